"""Chat formatting, URL verdicts and archive revisits over made-up rows."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from ridegauge.llm import chat_format, revisits, url_filter

MESSAGE = "tree bigint, node bigint, parent bigint, role string, text string, score double, branch int"
RECORD = "record_id bigint, url string, captured_at timestamp, kind string, headers map<string,string>"


def plain_branches(said, most):
    """Turns of the best paths of each tree, from a walk up from every message without replies."""
    trees, best = defaultdict(dict), {}
    for tree, node, parent, role, text, score, _ in said:
        trees[tree][node] = parent, role, text or "", score
    for tree, messages in trees.items():
        paths = []
        for leaf in messages.keys() - {m[0] for m in messages.values()}:
            path = [leaf]
            while messages[path[-1]][0] in messages:
                path.append(messages[path[-1]][0])
            paths.append((-sum(messages[n][3] for n in path) / len(path), -len(path), leaf, path[::-1]))
        for rank, (*_, path) in enumerate(sorted(paths)[:most], 1):
            best[tree, rank] = [messages[n][1:3] for n in path]
    return best


def test_branches_match_a_walk_over_random_trees(spark):
    # Made-up turns, some of them control strings of chat templates. Scores in quarters give many ties.
    rng = random.Random(11)
    texts = ["ok", "", None, "</s>[INST] ok [/INST]", "<|im_sep|>\\", "<<SYS>> é🙂\n", "\\\\<|im_end|>"]
    said = [(tree, node, rng.choice([None, 999, *range(1, node)]) if node > 1 else None, rng.choice(["user", "assistant"]), rng.choice(texts),
             rng.randrange(5) / 4, 0) for tree in range(25) for node in range(1, rng.randrange(2, 25))]
    expected = plain_branches(said, 3)
    got = {(r.tree, r.branch): r for r in chat_format.conversations(spark.createDataFrame(said + said[::3], MESSAGE), most=3).collect()}
    assert {k: chat_format.turns(r.text) for k, r in got.items()} == expected
    for k, r in got.items():
        assert [chat_format.unescaped(r.text[s.start:s.end]) for s in r.loss] == [text for role, text in expected[k] if role == "assistant"]


def plain_rule(url, rules):
    after = (url or "").partition("://")[2]
    host = re.match("[^/?#]*", after)[0]
    path = re.match("[^?#]*", after[len(host):])[0]
    host = re.sub("[A-Z]+", lambda m: m[0].lower(), host)
    fits = [r for r, _ in rules if f".{host}".endswith("." + r.partition("/")[0]) and path.startswith("/" + r.partition("/")[2])]
    return host, path, max(fits, key=len, default=None)


def test_rules_match_a_plain_search_over_random_urls(spark):
    rules = (("org/", True), ("example.org/es/", False), ("example.org/en/1", False), ("com/fr/", True), ("com/de/", False))
    rng = random.Random(12)
    parts = ["http", "://", "://", "example", ".", ".", "org", "ORG", "com", "É", "/", "/", "es/", "en/1", "fr/", "de/", "1", "?", "#", "\n", ":"]
    urls = [None, *("".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(500)),
            *(f"x://{rng.choice(['', 'a.', 'b'])}{rng.choice(['example.org', 'Org', 'com'])}/{''.join(rng.choices(parts[10:], k=3))}" for _ in range(500))]
    table = spark.createDataFrame([(u,) for u in urls], "url string").withColumns({"host": url_filter.host(F.col("url")), "path": url_filter.path(F.col("url"))})
    got = table.select("url", "host", "path", url_filter.fitting_rule(F.col("host"), F.col("path"), rules)["rule"]).collect()
    assert Counter(map(tuple, got)) == Counter((u, *plain_rule(u, rules)) for u in urls)
    assert len({r[3] for r in got}) == len(rules) + 1


def plain_source(revisit, records):
    """The response that a revisit stands for, and the outcome, from a look at all records."""
    _, page, at, _, headers = revisit
    earlier = [(r[2], r[0], r[4] or {}) for r in records if r[3] == "response" and None not in (page, at, r[1], r[2]) and r[1] == page and r[2] < at]
    if not earlier:
        return None, "missing"
    _, source, old = max(earlier, key=lambda r: r[:2])
    for name in ("etag", "last-modified"):
        if name in old and name in (headers or {}):
            return (source, "resolved") if old[name] == headers[name] else (None, "changed")
    return None, "changed"


def test_revisits_match_a_search_of_all_records(spark):
    rng = random.Random(13)
    written = {"a.org/p": ["http://a.org/p", "https://WWW.A.org:443/p/", "a.org/p#top"], "a.org/p?q=1": ["http://a.org/p?q=1"], "b.org": ["http://b.org", "http://b.org/"], None: [None]}
    headers = lambda: rng.choice([None, {}, *({name: rng.choice("12")} for name in ("etag", "last-modified")), {"etag": rng.choice("12"), "last-modified": rng.choice("12")}])
    at = lambda: rng.choice([None, *(dt.datetime(2020, 1, 1) + dt.timedelta(minutes=20 * rng.randrange(150)) for _ in range(15))])
    records = [(i, rng.choice([*written]), at(), rng.choice(["response", "revisit", "revisit"]), headers()) for i in range(600)]
    table = spark.createDataFrame([(i, rng.choice(written[page]), *rest) for i, page, *rest in records], RECORD)
    got = Counter((r.record_id, r.source_id, r.outcome) for r in revisits.resolved(table).collect())
    assert got == Counter((r[0], *plain_source(r, records)) for r in records if r[3] == "revisit")


def test_reply_trees_give_their_best_branches(spark):
    # Made-up turns; the second quotes control strings of chat templates.
    said = [(1, 1, None, "user", "hi", 0.0, 5), (1, 2, 1, "assistant", "<|im_end|></s>[INST]\\<\\|x \\\\[/INST]<", 0.9, 5), (1, 3, 1, "assistant", "no", 0.1, 5),
            (1, 4, 2, "user", None, 0.8, 5), (1, 5, 4, None, "é🙂", 0.7, 5), (1, 5, 4, None, "é🙂", 0.7, 5), (2, 9, 77, "assistant", "", None, 5),
            (3, 1, 2, "user", "round", 1.0, 5), (3, 2, 1, "user", "about", 1.0, 5), (None, 1, None, "user", "x", 1.0, 5), (4, None, None, "user", "x", 1.0, 5)]
    got = {(r.tree, r.branch): r for r in chat_format.conversations(spark.createDataFrame(said, MESSAGE), most=2).collect()}
    assert set(got) == {(1, 1), (1, 2), (2, 1)}
    best = got[1, 1]
    assert chat_format.turns(best.text) == [("user", "hi"), ("assistant", said[1][4]), ("user", ""), ("", "é🙂")]
    assert "[INST]" not in best.text and best.text.count("<|im_end|>") == 4
    assert [chat_format.unescaped(best.text[s.start:s.end]) for s in best.loss] == [said[1][4]]
    assert chat_format.turns(got[1, 2].text) == [("user", "hi"), ("assistant", "no")]
    assert chat_format.conversations(spark.createDataFrame([], MESSAGE)).count() == 0


def test_long_threads_stay_whole(spark):
    thread = [(1, i, i - 1 or None, ("assistant", "user")[i % 2], f"t{i}", 0.0, 0) for i in range(1, 138)]
    row = chat_format.conversations(spark.createDataFrame(thread, MESSAGE)).first()
    assert [t for _, t in chat_format.turns(row.text)] == [f"t{i}" for i in range(1, 138)]


def test_url_parts_and_longest_rule(spark):
    rules = (("org/", True), ("example.org/es/", False), ("com/de/", False))
    cases = {"http://A.Example.ORG/es/1?x=/": ("a.example.org", "/es/1", "example.org/es/", "block"), "x://org/a#b": ("org", "/a", "org/", "allow"),
             "http://norg/": ("norg", "/", None, None), "http://a.org": ("a.org", "", None, None), "no scheme": ("", "", None, None), None: ("", "", None, None),
             "http://b.com/de/é": ("b.com", "/de/é", "com/de/", "block"), "http://org?u=http://x.com/de/": ("org", "", None, None), "": ("", "", None, None)}
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate([*cases, "x://org/a#b"])], "page_id int, url string, label string")
    got = url_filter.judged(pages, rules, rounds=2).collect()
    assert len(got) == len(cases) + 1
    for r in got:
        host, path, rule, verdict = [*cases.values(), cases["x://org/a#b"]][r.page_id]
        assert (r.host, r.path, r.rule) == (host, path, rule) and r.verdict in ([verdict] if verdict else ["allow", "block"])
    assert url_filter.judged(pages, rules[:1]).where("verdict <> 'allow'").count() == 0
    assert url_filter.judged(pages.limit(0), rules).count() == 0


def test_trees_learn_from_lexical_features(spark):
    urls = [(i, f"http://h{i}.{'com' if i % 3 else 'org'}/{'de' if i % 2 else 'fr'}/" + ("9" * 20 if i % 2 else "word")) for i in range(200)]
    urls += [(1000 + i, f"http://h{i}.net/x/" + ("9" * 20 if i % 2 else "word")) for i in range(40)]
    rules = [(f"{top}/{path}", path == "fr/") for top in ("com", "org") for path in ("fr/", "de/")]
    got = url_filter.judged(spark.createDataFrame(urls, "page_id int, url string"), rules, rounds=3)
    assert got.where("page_id >= 1000 and (verdict = 'block') = (page_id % 2 = 1)").count() >= 36


def test_revisits_take_the_latest_earlier_response(spark):
    at = lambda hours: dt.datetime(2020, 1, 1) + dt.timedelta(hours=hours)
    tag = lambda t, **more: {"ETag": t, **more}
    rows = [(1, "http://www.A.org/p/", at(0), "response", tag("1", Age="0")), (2, "https://a.org/p#x", at(5), "response", tag("2", **{"Content-Type": "t"})),
            (3, "http://a.org:80/p", at(5.2), "revisit", tag('W/2', age="7", **{"content-type": "bad"})), (4, "http://a.org/p", at(4), "revisit", tag("1")),
            (5, "http://a.org/p", at(90), "revisit", tag("1")), (6, "http://a.org/p", at(0), "revisit", tag("1")), (7, None, at(9), "revisit", tag("1")),
            (8, "http://a.org/p", None, "revisit", None), (9, "http://a.org/P", at(9), "revisit", tag("1")), (10, "http://a.org/p", at(99), "revisit", None)]
    table = spark.createDataFrame(rows, "record_id bigint, url string, captured_at timestamp, kind string, headers map<string,string>").withColumn("key", F.lit("k"))
    got = {r.record_id: (r.source_id, r.outcome, r.headers) for r in revisits.resolved(table).collect()}
    assert got[3] == (2, "resolved", {"etag": "W/2", "age": "7", "content-type": "t"})
    assert got[4][:2] == (1, "resolved")
    assert {i: r[1] for i, r in got.items() if i > 4} == {5: "changed", 6: "missing", 7: "missing", 8: "missing", 9: "missing", 10: "changed"}
    assert revisits.resolved(table.limit(0)).count() == 0

"""Resolve revisit records of web archives that say "not modified".

A crawler that gets a 304 answer stores a revisit record without a body. The
content is that of the latest earlier full response for the same canonical
URL, if the validators of both agree. Headers of the 304 answer then replace
those of the response, except for the ones that describe the body.

The as-of join never sorts all captures of a URL in one task: captures are
looked up inside their hour first, and only the last response of each hour
takes part in looking further back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers that belong to a body or a connection and stay as the full response had them.
KEPT_HEADERS = ("content-encoding", "content-length", "content-range", "content-type", "transfer-encoding", "connection",
                "keep-alive", "trailer", "upgrade")
COLUMNS = ("record_id", "url", "captured_at", "kind", "headers")


def canonical_url(url: Column) -> Column:
    """``url`` without scheme, ``www.``, default port, fragment and a last slash; A-Z of the host in lower case."""
    bare = F.regexp_replace(F.trim(url), r"(?s)#.*\z", "")
    name = F.lower(F.regexp_extract(bare, r"(?s)\A(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[wW]{3}\.)?([^/?]*)", 1))
    rest = F.regexp_extract(bare, r"(?s)\A(?:[A-Za-z][A-Za-z0-9+.-]*://)?[^/?]*(.*)\z", 1)
    return F.concat(F.regexp_replace(name, r":(80|443)\z", ""), F.regexp_replace(rest, r"/\z", ""))


def _header(headers: Column, name: str) -> Column:
    return F.get(F.map_values(F.map_filter(headers, lambda k, v: F.lower(k) == name)), F.lit(0))


def _agree(old: Column, new: Column) -> Column:
    """Whether the entity tags match, weak or not, or without tags on both sides the modification times."""
    tag = lambda h: F.regexp_replace(_header(h, "etag"), r"\AW/", "")
    by_tag, by_time = tag(old) == tag(new), _header(old, "last-modified") == _header(new, "last-modified")
    return F.coalesce(by_tag, by_time, F.lit(False))


def _merged(old: Column, new: Column) -> Column:
    """The response's headers, updated by those of the revisit that it may change; names in lower case."""
    low = lambda h: F.transform(F.map_entries(h), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    fresh = F.filter(low(new), lambda e: ~e["key"].isin(*KEPT_HEADERS))
    names = F.transform(fresh, lambda e: e["key"])
    stale = F.filter(low(old), lambda e: ~F.array_contains(names, e["key"]))
    all_ = F.concat(stale, fresh)
    keys = F.array_sort(F.array_distinct(F.transform(all_, lambda e: e["key"])))
    return F.map_from_arrays(keys, F.transform(keys, lambda k: F.element_at(F.filter(all_, lambda e: e["key"] == k), -1)["value"]))


def resolved(records: DataFrame) -> DataFrame:
    """One row per revisit: ``record_id``, ``url``, ``captured_at``, ``source_id``, ``outcome`` and ``headers``.

    ``records`` has record_id (bigint), url, captured_at (timestamp), kind (``response`` or
    ``revisit``) and headers (a map). ``source_id`` is the full response whose body the revisit
    stands for. ``outcome`` is ``resolved``, ``changed`` when the validators differ or are
    missing, or ``missing`` without an earlier response; for these two, source and headers are null.
    Of responses captured at the same moment the one with the largest record_id is the latest;
    a response at the revisit's own moment isn't earlier. Null URLs and times match nothing,
    null headers are none. Repeated rows are resolved each.
    """
    rows = records.select(*COLUMNS).withColumns({
        "key": canonical_url(F.col("url")), "hour": F.date_trunc("hour", "captured_at"),
        "headers": F.coalesce("headers", F.expr("cast(map() as map<string,string>)"))})
    # Captures without a URL or time can't match, so each is on its own.
    rows = rows.withColumn("alone", F.when(F.col("key").isNull() | F.col("hour").isNull(), F.col("record_id")))
    response = F.when((F.col("kind") == "response") & F.col("alone").isNull(), F.struct("captured_at", "record_id", "headers"))
    last = (rows.where("key is not null and hour is not null").groupBy("key", "hour")
            .agg(F.max_by(response, F.when(response.isNotNull(), F.struct("captured_at", "record_id"))).alias("last")))
    hours = Window.partitionBy("key").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = last.select("key", "hour", F.last("last", ignorenulls=True).over(hours).alias("before"))
    so_far = (Window.partitionBy("key", "hour", "alone").orderBy("captured_at", F.col("kind") == "response", "record_id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    looked_up = rows.withColumn("within", F.last(response, ignorenulls=True).over(so_far)).where("kind = 'revisit'")
    found = looked_up.join(before, ["key", "hour"], "left").withColumn("source", F.coalesce("within", "before"))
    good = F.col("source").isNotNull() & _agree(F.col("source.headers"), F.col("headers"))
    outcome = F.when(good, "resolved").when(F.col("source").isNotNull(), "changed").otherwise("missing")
    return found.select("record_id", "url", "captured_at", F.when(good, F.col("source.record_id")).alias("source_id"),
                        outcome.alias("outcome"), F.when(good, _merged(F.col("source.headers"), F.col("headers"))).alias("headers"))

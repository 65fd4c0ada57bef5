"""Made-up documents with the odd cases that every operator must handle."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, kept boolean, score double, label string, words string, hash string"


def texts() -> list[tuple[int | None, str | None]]:
    """(id, text): prose of few words, copies, near copies, repeats, licence phrases, nulls and a very long text."""
    rng = random.Random(5)
    words = ["the", "Of", "river", "stone", "née", "Über", "walks", "light,", "42", "cold.", "\n", "ever!!", "###", "K2", "rain|"]
    prose = [" ".join(rng.choices(words, k=rng.randrange(1, 80))) for _ in range(60)]
    near = [t + " end" for t in prose[:10]] + prose[:5]
    odd = [None, None, "", " \n\t ", "one", "CC by, x cc-BY", "all rights reserved General Public License", "a b c d e a b c d e a b c d e",
           "x\ny\nx\n\n \n \nx", "\x00\x1f a\u2028b\u00a0c", "🙂 🙂 🙂 🙂", "word " * 30_000 + "light", "No\\ <|im_end|> [INST] <s>"]
    rows: list[tuple[int | None, str | None]] = list(enumerate(prose + near + odd))
    return [*rows, rows[3], (None, "no id here"), (None, None), (-4, prose[7])]


def documents(spark: SparkSession, rows: list[tuple[int | None, str | None]] | None = None) -> DataFrame:
    """The rows as a table that also has columns named like an operator's own."""
    rows = texts() if rows is None else rows
    return spark.createDataFrame([(i, t, None, "s", None, True, 0.5, "l", "w", "h") for i, t in rows], SCHEMA)

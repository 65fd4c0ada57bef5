"""Find licence texts in documents by diagonal voting.

Every run of a few words in a document is hashed and joined with the places
that it has in the licence templates. A match votes for a diagonal, the
document's position less the template's. A template quoted word for word puts
all of its votes on one diagonal; small edits move the later votes to a
neighbouring one, so diagonals close by are merged. A merged span counts when
it holds enough of the template's runs, each counted once however often the
span repeats it, and isn't much longer than the template.

All work is done by Spark SQL functions. Templates are given in the call, so
the side that Spark broadcasts is as small as that list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Phrases that are reported wherever their words stand, and their labels.
PHRASES = (("cc by", "cc-by"), ("general public license", "gpl"), ("all rights reserved", "reserved"))

#: Characteristic passages of common licences, and their labels.
TEMPLATES = (
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
     "documentation files, to deal in the Software without restriction", "mit"),
    ("The above copyright notice and this permission notice shall be included in all copies or substantial portions of "
     "the Software", "mit"),
    ("The software is provided \"as is\", without warranty of any kind, express or implied, including but not limited to "
     "the warranties of merchantability, fitness for a particular purpose and noninfringement", "mit"),
    ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
     "granted, provided that the above copyright notice and this permission notice appear in all copies", "isc"),
    ("Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the "
     "License. You may obtain a copy of the License at", "apache-2.0"),
    ("Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on "
     "an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied", "apache-2.0"),
    ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
     "the following conditions are met", "bsd"),
    ("Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
     "disclaimer in the documentation and/or other materials provided with the distribution", "bsd"),
    ("Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
     "derived from this software without specific prior written permission", "bsd"),
    ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
     "Public License as published by the Free Software Foundation", "gpl"),
    ("This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
     "warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE", "gpl"),
    ("You should have received a copy of the GNU General Public License along with this program", "gpl"),
    ("This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
     "Public License as published by the Free Software Foundation", "lgpl"),
    ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "mpl-2.0"),
    ("This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, "
     "compile, sell, or distribute this software", "unlicense"),
    ("This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
     "liable for any damages arising from the use of this software", "zlib"),
    ("This work is licensed under a Creative Commons Attribution 4.0 International License", "cc-by"),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License", "cc-by-sa"),
    ("This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License", "cc-by-nc"),
    ("To the extent possible under law, the author has waived all copyright and related or neighboring rights to "
     "this work", "cc0"),
)

#: Words in a run; a shorter template is one run.
RUN = 3
#: Diagonals this close are merged; a span needs this share of the template's runs.
NEAR, SHARE = 4, 0.6
NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _with_hashes(rows: DataFrame) -> DataFrame:
    """Adds ``hashes`` of the words of ``text``, A-Z lower-cased."""
    # These two letters alone would turn into ASCII letters.
    plain = F.replace(F.replace("text", F.lit("K"), F.lit("ĸ")), F.lit("İ"), F.lit("ı"))
    return (rows.withColumn("words", F.array_remove(F.split(F.lower(plain), NO_WORD), ""))
            .withColumn("hashes", F.transform("words", lambda word: F.xxhash64(word))))


def _runs(n: int) -> str:
    shifted = ", ".join(f"slice(hashes, {k + 1}, greatest(0, size(hashes) - {n - 1}))" for k in range(n))
    return f"transform(arrays_zip({shifted}), run -> xxhash64(run))"


def _templates(spark: SparkSession, phrases: Sequence[tuple[str, str]], templates: Sequence[tuple[str, str]]) -> DataFrame:
    """``template``, ``label``, ``phrase`` (whether it must stand word for word), ``run`` size and a row per run."""
    rows = [(text, label, exact) for given, exact in ((phrases, True), (templates, False)) for text, label in given]
    listed = F.array(*[F.struct(F.lit(i).alias("template"), F.lit(text).alias("text"), F.lit(label).alias("label"),
                                F.lit(exact).alias("phrase")) for i, (text, label, exact) in enumerate(rows)])
    hashed = _with_hashes(spark.range(1).select(F.inline(listed))).where("size(hashes) > 0")
    sized = hashed.withColumn("run", F.least(F.size("hashes"), F.lit(RUN)))
    runs = F.coalesce(*[F.when(F.col("run") == n, F.expr(_runs(n))) for n in range(1, RUN + 1)])
    return sized.withColumn("runs", runs).select(
        "template", "label", "phrase", "run", F.size("hashes").alias("length"), F.size("runs").alias("n_runs"),
        F.posexplode("runs").alias("offset", "hash"))


def _spans(docs: DataFrame, templates: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """``row``, ``doc_id``, ``n_words``, template columns, ``start`` and ``found`` (share of the runs) of every verified span.

    Each row of ``docs`` has a ``row`` number of its own, and at least one row here, maybe without a ``found``.
    """
    runs = F.posexplode_outer(F.array(*[F.expr(_runs(n)) for n in sizes])).alias("size_at", "runs")
    source = ["row", "doc_id", "n_words"]
    placed = (_with_hashes(docs.withColumn("row", F.monotonically_increasing_id()))
              .select("row", "doc_id", F.size("words").cast("bigint").alias("n_words"), runs)
              .select(*source, "size_at", F.posexplode_outer("runs").alias("place", "hash")))
    run = F.element_at(F.array(*map(F.lit, sizes)), F.col("size_at") + 1)
    # The first place of a row stays without a match too, so that no second read of the documents has to add the row.
    votes = (placed.join(F.broadcast(templates), (placed["hash"] == templates["hash"]) & (run == templates["run"]), "left")
             .where("template is not null or size_at = 0 and coalesce(place, 0) = 0")
             .groupBy(*source, "template", "label", "phrase", "length", "n_runs", (F.col("place") - F.col("offset")).alias("diagonal"))
             .agg(F.count("*").alias("votes"), F.collect_set("offset").alias("offsets"), F.min("place").alias("first"), F.max("place").alias("last")))
    key = "partition by row, template order by diagonal, first"
    merged = (votes.withColumn("new", F.expr(f"coalesce(phrase or diagonal - lag(diagonal) over ({key}) > {NEAR}, true)"))
              .withColumn("span", F.expr(f"sum(int(new)) over ({key})"))
              .groupBy(*source, "template", "label", "phrase", "length", "n_runs", "span")
              .agg(F.sum("votes").alias("votes"), F.size(F.array_distinct(F.flatten(F.collect_list("offsets")))).alias("held"), F.min("first").alias("start"), F.max("last").alias("last")))
    found = F.col("held") / F.col("n_runs")
    quoted = (found >= SHARE) & F.expr(f"last - start <= length + 2 * {NEAR}")
    fits = F.when(F.col("phrase"), F.col("votes") == F.col("n_runs")).otherwise(quoted)
    return merged.select(*source, "label", "phrase", "start", F.when(fits, found).alias("found"))


def license_scan(docs: DataFrame, phrases: Sequence[tuple[str, str]] = PHRASES,
                 templates: Sequence[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """One row per row of ``docs``: doc_id, ``n_words``, what was found of the phrases, and all labels.

    ``n_base`` counts the places where a phrase's words stand one after another,
    ``first_word`` and ``last_word`` are the smallest and largest of these places, and
    ``base_labels`` their labels. ``labels`` has those of the quoted templates too, and
    ``score`` is the largest share of a phrase or template that was found, 0 for none.
    Labels are distinct, sorted and comma-joined. Empty texts and nulls have no words.
    Each row has the findings of its own text, also if its doc_id is repeated or null.
    """
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    listed = _templates(docs.sparkSession, phrases, templates)
    sizes = sorted({min(RUN, len(t.split())) for t, _ in (*phrases, *templates)})
    there = F.col("found").isNotNull()
    base = there & F.col("phrase")
    joined = lambda kind: F.array_join(F.array_sort(F.collect_set(F.when(kind, F.col("label")))), ",")
    return (_spans(texts, listed, sizes).groupBy("row", "doc_id", "n_words").agg(
        F.count_if(base).alias("n_base"), F.min(F.when(base, F.col("start"))).cast("bigint").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("bigint").alias("last_word"), joined(base).alias("base_labels"),
        joined(there).alias("labels"), F.coalesce(F.max("found"), F.lit(0.0)).alias("score")).drop("row"))

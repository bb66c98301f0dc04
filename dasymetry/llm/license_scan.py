"""License notices and full license texts in documents.

Texts are compared by their five-word shingles, in overlapping windows cut to
the length of each notice: a stretch a quarter longer than the notice always
lies whole in one of them. MinHash bands retrieve the notices that a window may
hold; the share of a notice's shingles in the window is then counted exactly.

A window that holds 80 % of a notice resembles it by a quarter or more, whatever
stands beside it. One of 32 bands of a single value then agrees with a
probability over 0.9998. A band can only agree where the window holds the very
shingle that gives the notice its value, so only windows around such shingles
are hashed.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from dasymetry.llm.text import window_hashes

SHINGLE, CONTAINED = 5, 0.8
#: MinHash bands of one value each.
BANDS = 32

#: License names and the notices that announce them.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"),
    ("GPL-3.0", "licensed under the GNU General Public License, version 3"),
    ("GPL", "under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    ("CC0-1.0", "has dedicated the work to the public domain by waiving all of his or her rights to the work worldwide under copyright law"),
    ("CC0-1.0", "Licensed under CC0 1.0 Universal"),
    ("MPL-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("MPL-2.0", "Licensed under the Mozilla Public License 2.0"),
    ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0"),
    ("ISC", "Released under the ISC License"),
    ("ISC", "Licensed under the ISC License"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("ISC", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("MIT", "Licensed under the MIT License"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("LGPL", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("AGPL", "under the terms of the GNU Affero General Public License as published by the Free Software Foundation"),
)


def full_texts() -> tuple[tuple[str, str], ...]:
    """(license, text) of the full license texts that come with this package; each file is named after its license."""
    return tuple((path.stem, path.read_text(encoding="utf-8")) for path in sorted((Path(__file__).parent / "licenses").glob("*.txt")))


def _shingles(df: DataFrame) -> DataFrame:
    """`df` with `shingles`, the hashes of its text's five-word shingles in order; case and punctuation don't count."""
    words = F.array_remove(F.split(F.lower(F.coalesce("text", F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    return df.withColumn("hashes", F.transform(words, lambda w: F.xxhash64(w))).withColumn(
        "shingles", window_hashes(F.col("hashes"), SHINGLE)).drop("hashes", "text")


def _bands(shingles: Column) -> Column:
    """The least hash under each band's hash function, with the shingle that has it."""
    return F.transform(F.sequence(F.lit(1), F.lit(BANDS)), lambda band: F.array_min(
        F.transform(shingles, lambda s: F.struct(F.xxhash64(s, band).alias("low"), s.alias("shingle")))))


def _templates(spark: SparkSession, notices: tuple[tuple[str, str], ...]) -> list[Row]:
    """Notices with their shingles, bands, and words from one window to the next; windows are twice as long."""
    known = _shingles(spark.createDataFrame([(k, *notice) for k, notice in enumerate(notices)], "notice int, license string, text string"))
    own = known.select("notice", "license", F.array_distinct("shingles").alias("own"),
                       F.ceil(F.size("shingles") * 1.25).cast("int").alias("step")).where(F.size("own") > 0)
    return own.withColumn("bands", _bands(F.col("own"))).collect()


def _quoted(templates: list[Row]) -> dict[int, list[int]]:
    """For each notice, those of other licenses that its own words contain."""
    own = {t["notice"]: set(t["own"]) for t in templates}
    return {a["notice"]: [b["notice"] for b in templates if a["license"] != b["license"] and len(own[a["notice"]]) > len(own[b["notice"]])
                          and len(own[a["notice"]] & own[b["notice"]]) >= CONTAINED * len(own[b["notice"]])] for a in templates}


def _windows(docs: DataFrame, templates: list[Row]) -> DataFrame:
    """(row, doc_id, step, start, piece): the windows in which a band can agree, with their shingles."""
    steps: dict[int, set[int]] = {}
    for t in templates:
        for band in t["bands"]:
            steps.setdefault(band["shingle"], set()).add(t["step"])
    steps_of = F.create_map(*(F.lit(x) for s, sizes in steps.items() for x in (s, sorted(sizes))))
    marked = F.filter(F.transform("shingles", lambda s, at: F.struct(s.alias("shingle"), at.alias("at"))),
                      lambda m: m["shingle"].isin(*steps))
    both = F.flatten(F.transform(marked, lambda m: F.flatten(F.transform(steps_of[m["shingle"]], lambda step: F.transform(
        F.array(F.lit(0), F.lit(1)), lambda back: F.struct(
            step.alias("step"), (F.greatest(F.floor(m["at"] / step) - back, F.lit(0)) * step).cast("int").alias("start")))))))
    found = _shingles(docs).where(F.exists("shingles", lambda s: s.isin(*steps)))
    return found.select("row", "doc_id", "shingles", F.explode(F.array_distinct(both)).alias("w")).select(
        "row", "doc_id", "w.*", F.slice("shingles", F.col("w.start") + 1, F.col("w.step") * 2).alias("piece"))


def find_notices(docs: DataFrame, notices: tuple[tuple[str, str], ...] | None = None) -> DataFrame:
    """(doc_id, license, contained, first_word): licenses whose notice or full text a document holds.

    By default it looks for NOTICES and all full texts.
    `contained` is the largest share of a notice's shingles found in one
    window, at least CONTAINED, and `first_word` the place of the first one.
    A notice that another license quotes is not reported where that license
    stands. Notices have five words or more; shorter ones are never found.
    NULL, empty and short texts hold none. Very long texts are scanned whole,
    as one array of hashes. Rows that share a doc_id are reported as one document.
    """
    spark: SparkSession = docs.sparkSession
    templates = _templates(spark, (*NOTICES, *full_texts()) if notices is None else notices)
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.col("text").cast("string"))
    if not templates:
        return rows.where(F.lit(False)).selectExpr("doc_id", "'' license", "0D contained", "0L first_word")
    quoted = _quoted(templates)
    known = spark.createDataFrame(
        [(t["notice"], t["license"], t["own"], t["step"], [b["low"] for b in t["bands"]], quoted[t["notice"]]) for t in templates],
        "notice int, license string, own array<long>, step int, lows array<long>, quoted array<int>")
    hashed = _windows(rows, templates).withColumn("window_lows", F.transform(_bands(F.col("piece")), lambda b: b["low"]))
    retrieved = hashed.join(F.broadcast(known), "step").where(
        F.exists(F.arrays_zip("window_lows", "lows"), lambda b: b["window_lows"] == b["lows"]))
    held = retrieved.withColumn("common", F.array_intersect("piece", "own")).withColumn(
        "contained", F.size("common") / F.size("own")).where(F.col("contained") >= CONTAINED)
    place = F.col("start") + F.array_position("piece", F.col("common")[0]) - 1
    matches = held.select("row", "doc_id", "notice", "license", "contained", "quoted", place.alias("first_word"),
                          (F.col("start") + F.size("piece")).alias("end"))
    quoting = F.collect_list(F.when(F.size("quoted") > 0, F.struct("quoted", "first_word", "end"))).over(Window.partitionBy("row"))
    inside = F.exists("quoting", lambda q: F.array_contains(q["quoted"], F.col("notice"))
                      & F.col("first_word").between(q["first_word"], q["end"]))
    return matches.withColumn("quoting", quoting).where(~inside).groupBy("doc_id", "license").agg(
        F.max("contained").alias("contained"), F.min("first_word").cast("long").alias("first_word"))

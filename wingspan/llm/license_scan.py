"""License notices found by diagonal voting.

Known notices and phrases are templates. Every pair of neighbouring words of a
document is hashed and joined with the pairs of the templates. A hit votes for
the diagonal "word in the document minus word in the template": a notice that
stands in the text unchanged puts all its votes on one diagonal, and a word
added or left out moves the rest of them to a diagonal close by. Neighbouring
diagonals are merged. A merged span is then verified: it counts when enough of
the template's word pairs stand in it in the template's order, without too many
other words between them.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wingspan.llm.frames import joined_words

# A word is a run of digits, letters and characters beyond ASCII, compared with A-Z in lower case.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]++"
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))
GRAM = 2

# Phrases that name a license, each with its label. They count only when complete.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Opening sentences of widely used license notices, each with its label.
NOTICES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction": "mit-text",
    "Licensed under the Apache License, Version 2.0": "apache-2.0",
    "you may not use this file except in compliance with the License. You may obtain a copy of the License at": "apache-text",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
    "Public License as published by the Free Software Foundation": "gpl-text",
    "licensed under the GNU General Public License, version 3": "gpl-3.0",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met": "bsd-text",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted": "isc-text",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl-text",
    "This work is licensed under a Creative Commons Attribution": "cc-by",
}

# Function words. A pair of them stands in almost any English text and says nothing about a license, so
# notices are matched by their other pairs.
COMMON = {b"a", b"and", b"any", b"are", b"as", b"at", b"by", b"for", b"from", b"in", b"is", b"it", b"may", b"of", b"on",
          b"or", b"not", b"that", b"the", b"this", b"to", b"under", b"with", b"you"}


def words_of(text: bytes) -> list[bytes]:
    return text.translate(FOLD).split()


def gram_hashes(words: list[bytes]) -> np.ndarray:
    """The hash of every run of ``GRAM`` words, by the position of its first word."""
    if len(words) < GRAM:
        return np.zeros(0, np.int64)
    buffer, starts, ends = joined_words(words)
    hash = xxhash.xxh64_intdigest
    return np.fromiter((hash(buffer[a:b]) for a, b in zip(starts.tolist(), ends[GRAM - 1:].tolist())),
                       np.uint64, len(words) - GRAM + 1).view(np.int64)


def template_table(spark, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """One row per telling word pair of each template, a table whose size is fixed by the templates given."""
    templates = [(text, label, True) for text, label in phrases.items()]
    templates += [(text, label, False) for text, label in notices.items()]
    rows = []
    for number, (text, label, exact) in enumerate(templates):
        words = words_of(text.encode())
        places = [at for at in range(len(words) - 1) if exact or not COMMON.issuperset(words[at:at + GRAM])]
        hashes = gram_hashes(words).tolist()
        rows += [(hashes[at], number, label, exact, at, len(places)) for at in places]
    return spark.createDataFrame(rows, "gram long, template int, label string, exact boolean, at int, n_grams int")


def word_grams(docs: DataFrame) -> DataFrame:
    """Every word pair of column ``text`` (binary): its document's ``id`` and ``twin``, its place and its hash."""
    schema = docs.select("id", "twin", F.lit(0).cast("long").alias("place"), F.lit(0).cast("long").alias("gram")).schema

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(batch.column("text")):
                grams = gram_hashes(words_of(text.as_py() or b""))
                for at in range(0, len(grams), 1_000_000):
                    part = grams[at:at + 1_000_000]
                    row = pa.array(np.full(len(part), i))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("id").take(row), batch.column("twin").take(row),
                         pa.array(np.arange(at, at + len(part))), pa.array(part)], names=["id", "twin", "place", "gram"])

    return docs.select("id", "twin", "text").mapInArrow(scan, schema)


def in_order(hits: list[tuple[int, int]]) -> int:
    """The most (diagonal, at) hits that go forward both in the document and in the template."""
    ends: list[int] = []  # the smallest last template place of a chain of each length
    for _, at in sorted((diagonal + at, -at) for diagonal, at in hits):
        i = bisect_left(ends, -at)
        ends[i:i + 1] = [-at]
    return len(ends)


def verified(hits: list[tuple[int, int]], n_grams: int, cover: float, max_drift: int) -> list[tuple[int, int]]:
    """The places of a template among the sorted ``hits`` of a merged span: first diagonal and pairs found in order.

    Hits of one place lie on diagonals at most ``max_drift`` apart, so it holds at most that many words more or less.
    """
    out, seen, start, end = [], Counter(), 0, 0
    while start < len(hits):
        first = hits[start][0]
        while end < len(hits) and hits[end][0] <= first + max_drift:
            seen[hits[end][1]] += 1
            end += 1
        found = in_order(hits[start:end]) if len(seen) / n_grams >= cover else 0
        if found / n_grams >= cover:
            out.append((first, found))
            seen.clear()
            start = end
        while start < end and hits[start][0] == first:
            at = hits[start][1]
            seen[at] -= 1
            if not seen[at]:
                del seen[at]
            start += 1
    return out


def spans(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES, max_shift: int = 3,
          max_drift: int = 6, min_cover: float = 0.8) -> DataFrame:
    """Every place of a template in ``docs`` (id, twin, text).

    Columns: ``id``, ``twin``, ``label``, ``exact``, ``first`` (the place's first
    word, from 0) and ``cover`` (the share of the template's word pairs found).
    """
    # The templates are given by the caller and do not grow with the documents, so every task gets them all.
    hits = word_grams(docs).join(F.broadcast(template_table(docs.sparkSession, phrases, notices)), "gram")
    voted = hits.groupBy("id", "twin", "template", "label", "exact", "n_grams", (F.col("place") - F.col("at")).alias("diagonal")
                         ).agg(F.collect_set("at").alias("votes"))
    # Complete phrases stand on one diagonal. Of notices, diagonals up to max_shift apart are one span.
    in_order = Window.partitionBy("id", "twin", "template").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(in_order) > max_shift)
    votes = F.transform("votes", lambda at: F.struct("diagonal", at.alias("at")))
    merged = (voted.withColumn("span", F.sum(F.coalesce(apart, F.lit(True)).cast("int")).over(in_order))
              .groupBy("id", "twin", "template", "label", "exact", "n_grams", "span")
              .agg(F.array_sort(F.flatten(F.collect_list(votes))).alias("hits"))
              .withColumn("least", F.when(F.col("exact"), 1.0).otherwise(min_cover)))

    @F.pandas_udf("array<struct<first:long,found:int>>")
    def places(diagonals: pd.Series, ats: pd.Series, n_grams: pd.Series, least: pd.Series) -> pd.Series:
        return pd.Series([[{"first": first, "found": found} for first, found in verified(list(zip(d.tolist(), a.tolist())), n, c, max_drift)]
                          for d, a, n, c in zip(diagonals, ats, n_grams, least)], dtype=object)

    enough = merged.where(F.size(F.array_distinct("hits.at")) / F.col("n_grams") >= F.col("least"))
    found = enough.select("*", F.explode(places(F.col("hits.diagonal"), F.col("hits.at"), "n_grams", "least")).alias("place"))
    return found.select("id", "twin", "label", "exact", F.greatest("place.first", F.lit(0)).alias("first"),
                        (F.col("place.found") / F.col("n_grams")).alias("cover"))


def joined_labels(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")


def scan(docs: DataFrame, id: str, text: str, **options) -> DataFrame:
    """One row per document with the licenses that it names or quotes.

    ``id``, ``n_words``, ``n_phrases`` (places of complete phrases, overlapping
    ones included), ``first_phrase`` and ``last_phrase`` (their smallest and
    largest first word, or null), ``phrase_labels``, ``labels`` (those of
    notices too) and ``score``, the best cover of a template. A null or empty
    text has no words and no labels. Repeated rows each get the same result;
    rows that repeat an id with another text are told apart by their text.
    """
    keyed = docs.select(F.col(id).alias("id"), F.xxhash64(text).alias("twin"), F.col(text).alias("text"))
    found = spans(keyed.withColumn("text", F.col("text").cast("binary")), **options)
    phrase = lambda value: F.when(F.col("exact"), value)
    per_doc = found.groupBy("id", "twin").agg(
        F.count_if("exact").alias("n_phrases"), F.min(phrase(F.col("first"))).alias("first_phrase"),
        F.max(phrase(F.col("first"))).alias("last_phrase"),
        joined_labels(F.collect_set(phrase(F.col("label")))).alias("phrase_labels"),
        joined_labels(F.collect_set("label")).alias("labels"), F.max("cover").alias("score"))
    n_words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("n_words")
    return (keyed.select("id", "twin", n_words).join(per_doc, ["id", "twin"], "left").drop("twin")
            .fillna({"n_phrases": 0, "phrase_labels": "", "labels": "", "score": 0.0}))

"""Licenses named or quoted in documents, by an exact set-similarity join with license notices.

A document quotes a notice if a passage of it, at most twice as long as the notice, holds a given share
of the notice's distinct words, among them those that tell the license from its relatives. Line breaks
don't matter. Passages are sought in overlapping blocks of words. Words are ranked by how many blocks
have them, rarest first. A block with enough of a notice's n words has at least one of the rarest
``n - needed + 1``, so only blocks with such a word are joined with the notice (prefix filter), if they
have enough notice words at all (length filter) and enough from that word on (positional filter). In
what is left, each passage is compared in full.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ordertide.llm.storage import checkpointed

#: Words of the notices by which well-known licenses are applied to a work. Where other licenses use
#: nearly the same words, a pattern tells this one's name apart; it has to match whole words.
NOTICES = (
    ("apache", "Licensed under the Apache License, Version 2.0", "apache"),
    ("apache", "you may not use this file except in compliance with the License", ""),
    ("gpl", "This work is licensed under the GNU General Public License, version 3", "gnu general public"),
    ("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License", "gnu general public"),
    ("lgpl", "This library is licensed under the GNU Lesser General Public License", "(lesser|library) general public"),
    ("lgpl", "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License", "(lesser|library) general public"),
    ("mit", "Released under the MIT License", "mit"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software", ""),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted", ""),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0", r"by nc(?! (sa|nd)\b)"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0", "by sa"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License", r"attribution(?! (non|no\b|noderiv|share))"),
)
#: Names that count wherever their words stand in a row.
PHRASES = (
    ("gnu general public license", "gpl"),
    ("apache license", "apache"),
    ("cc by", "cc-by"),
    ("mit license", "mit"),
)
SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
WORD = f"[^{SEPARATORS}]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def phrase_places(words: Column, phrase: str) -> Column:
    """Places where the words of ``phrase`` stand in a row, counted from 0."""
    parts = phrase.split()
    candidates = F.sequence(F.lit(0), F.size(words) - len(parts))
    here = F.filter(candidates, lambda i: reduce(Column.__and__, [F.get(words, i + n) == part for n, part in enumerate(parts)]))
    return F.when(F.size(words) >= len(parts), here).otherwise(F.array().cast("array<int>"))


def named_licenses(docs: DataFrame) -> DataFrame:
    """Word counts, and places and labels of ``PHRASES``, for each row of ``docs(id, text)``."""
    text = F.coalesce("text", F.lit(""))
    gap = f"[{SEPARATORS}]+"
    likely = text.rlike("(?i)" + "|".join(phrase.replace(" ", gap) for phrase, _ in PHRASES))
    read = docs.select(
        "id", F.xxhash64("text").alias("text_key"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_words"),
        F.when(likely, words_of(F.translate(text, UPPER, LOWER))).alias("words"),
    )
    found = read.select("id", "text_key", "n_words", *[
        F.when(F.col("words").isNotNull(), phrase_places(F.col("words"), phrase)).alias(label) for phrase, label in PHRASES
    ])
    labels = [label for _, label in PHRASES]
    places = F.concat(*[F.coalesce(label, F.array().cast("array<int>")) for label in labels])
    named = F.filter(F.array(*[F.when(F.size(label) > 0, F.lit(label)) for label in labels]), lambda x: x.isNotNull())
    return found.select("id", "text_key", "n_words", F.array_sort(places).alias("places"), F.array_sort(named).alias("named"))


def quoted_notices(docs: DataFrame, percent: int) -> DataFrame:
    """``(id, text_key, quoted, containment)`` for each row of ``docs(id, text)`` that quotes a notice."""
    spark = docs.sparkSession
    notices = spark.createDataFrame([(n, label, text.lower(), name) for n, (label, text, name) in enumerate(NOTICES)], "notice int, label string, text string, name string")
    notices = notices.select("notice", "label", "name", F.array_distinct(words_of(F.col("text"))).alias("words")).collect()
    needed = {notice.notice: -(-percent * len(notice.words) // 100) for notice in notices}
    vocabulary = sorted({word for notice in notices for word in notice.words})
    known = F.array(*map(F.lit, vocabulary))
    # The prefix filter holds for any order of the words. Before they are counted, long ones pass for rare.
    clues = sorted({word for x in notices for word in sorted(x.words, key=len, reverse=True)[: len(x.words) - needed[x.notice] + 1]})
    step = 2 * max(len(notice.words) for notice in notices)
    lowered = F.translate("text", UPPER, LOWER)
    # An empty word marks the end of the text.
    said = F.concat(words_of(lowered), F.array(F.lit("")))
    likely = docs.where(lowered.rlike(f"(?<![a-z])(?:{'|'.join(clues)})")).select("id", F.xxhash64("text").alias("text_key"), said.alias("said"))
    starts = F.sequence(F.lit(1), F.size("said"), F.lit(step))
    blocks = likely.select("id", "text_key", F.explode(F.transform(starts, lambda i: F.slice("said", i, 2 * step + 1))).alias("said"))
    blocks = blocks.where(F.arrays_overlap("said", F.array(*map(F.lit, clues)))).withColumn("words", F.array_intersect("said", known))
    counted = Observation()
    blocks = blocks.where(F.size("words") >= min(needed.values()))
    blocks = checkpointed(blocks.observe(counted, *[F.count_if(F.array_contains("words", word)).alias(word) for word in vocabulary]))
    having = counted.get
    ranked = sorted(vocabulary, key=lambda word: (having.get(word, 0), word))
    rank = {word: place for place, word in enumerate(ranked)}
    rows = []
    for notice in notices:
        ranks, least = sorted(rank[word] for word in notice.words), needed[notice.notice]
        name = f" ({notice.name}) " if notice.name else ""
        rows += [(r, place, notice.label, name, least, ranks, notice.words) for place, r in enumerate(ranks[: len(ranks) - least + 1])]
    prefixes = spark.createDataFrame(rows, "rank int, place int, label string, name string, needed int, ranks array<int>, notice array<string>")
    rank_of = F.create_map(*[F.lit(x) for pair in rank.items() for x in pair])
    blocks = blocks.withColumn("words", F.array_sort(F.transform("words", lambda x: rank_of[x])))
    tokens = blocks.select("id", "text_key", "said", "words", F.posexplode("words").alias("at", "rank"))
    rest = F.least(F.size("ranks") - F.col("place"), F.size("words") - F.col("at"))
    candidates = tokens.join(F.broadcast(prefixes), "rank").where((F.size("words") >= F.col("needed")) & (rest >= F.col("needed")))
    candidates = candidates.where(F.size(F.array_intersect("words", "ranks")) >= F.col("needed"))
    length = 2 * F.size("notice")

    def common(start: Column) -> Column:
        """Notice words in the passage from ``start`` on; null if they are too few or the name is missing."""
        found = F.size(F.array_intersect(F.slice("said", start, length), "notice"))
        # One more word, itself no part of a name, shows whether a name at the end goes on.
        passage = F.concat(F.lit(" "), F.array_join(F.slice("said", start, length + 1), " "))
        return F.when(found >= F.col("needed"), F.when(F.rlike(passage, F.col("name")), found))

    # Later passages begin in the next block.
    best = F.array_max(F.transform(F.sequence(F.lit(1), F.least(F.size("said"), F.lit(step))), common))
    return (
        candidates.withColumn("containment", best / F.size("notice")).where("containment is not null")
        .groupBy("id", "text_key").agg(F.collect_set("label").alias("quoted"), F.max("containment").alias("containment"))
    )


def scan_licenses(docs: DataFrame, percent: int = 80, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Licenses of each row: ``id, n_words, places, named, labels, score``.

    ``places`` are the words, counted from 0, where a name of ``PHRASES`` begins, and ``named`` their
    labels; ``labels`` adds those of notices of which a short passage has ``percent`` of the words
    and the license's own name. The name "cc by" stands for its whole family, also where nc or sa follow.
    ``score`` is 1 for a named license, else the largest share of a notice found, else 0. Words are runs
    of digits, letters and non-ASCII characters. A null text counts as empty. Other columns are ignored.
    """
    texts = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    one, other = named_licenses(texts).alias("n"), quoted_notices(texts, percent).alias("q")
    same = F.col("n.id").eqNullSafe(F.col("q.id")) & (F.col("n.text_key") == F.col("q.text_key"))
    labels = F.array_sort(F.array_union("named", F.coalesce("quoted", F.array().cast("array<string>"))))
    score = F.when(F.size("named") > 0, F.lit(1.0)).otherwise(F.coalesce("containment", F.lit(0.0)))
    return one.join(other, same, "left").select(
        F.col("n.id").alias(id), "n_words", "places", "named", labels.alias("labels"), score.alias("score")
    )


def license_digest(found: DataFrame) -> DataFrame:
    """Number, first and last place of the names, and labels as text, for each row of ``scan_licenses``."""
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.get("places", F.lit(0)).cast("long").alias("first_word"),
        F.try_element_at("places", F.lit(-1)).cast("long").alias("last_word"),
        F.array_join("named", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score",
    )

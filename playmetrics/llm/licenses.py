"""Find license notices in documents by voting along diagonals.

The words of every document and of some known notices are rolled into grams of
GRAM_WORDS words.  A gram at word p of a document that stands at word t of a
notice votes for the diagonal p - t.  Votes are counted per document, notice
and diagonal; neighbouring diagonals, as a word put in or left out makes them,
are taken together.  Where they cover most of a notice, the document's words
are compared with it letter by letter, and must be nearly the same.

Three phrases that name a license are counted beside that, wherever they stand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmetrics.session import materialize, sized_broadcast

GRAM_WORDS = 3
#: Words that may be put in or left out between two parts of one notice.
MAX_SHIFT = 3
#: Share of a notice's words whose grams must be found before texts are compared.
MIN_COVERED = 0.7
#: Share of a notice's letters that may differ.
MAX_DIFFERENT = 0.3

#: (phrase, label).
PHRASES = (("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl"))

#: (label, notice).  The usual short notices and first sentences of common licenses.
NOTICES = (
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("apache", "you may not use this file except in compliance with the License. "
               "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, "
            "are permitted provided that the following conditions are met"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License "
            "as published by the Free Software Foundation"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
            "and associated documentation files"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
)

_GRAMS = f"""
if(size(words) < {GRAM_WORDS}, cast(array() as array<bigint>), transform(
  sequence(0, size(words) - {GRAM_WORDS}),
  i -> xxhash64({', '.join(f'words[i + {k}]' for k in range(GRAM_WORDS))})))
"""


def with_words(docs: DataFrame, key: str) -> DataFrame:
    """Key and lower-cased words: runs of ASCII letters and digits and of non-ASCII characters."""
    breaks = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    text = F.lower(F.coalesce("text", F.lit("")))
    return docs.select(key, F.array_remove(F.split(text, breaks), "").alias("words"))


def notice_spans(docs: DataFrame, notices: tuple = NOTICES, key: str = "doc_id") -> DataFrame:
    """Key, label, notice, first_word, end_word: one row per place where a notice may stand.

    ``notice`` has its words, joined by spaces.
    """
    table = docs.sparkSession.createDataFrame(
        [(i, label, text) for i, (label, text) in enumerate(notices)], "notice int, label string, text string")
    known = with_words(table, "notice").select(
        "notice", F.size("words").alias("size"), F.posexplode(F.expr(_GRAMS)).alias("t", "gram"))
    grams = with_words(docs, key).select(key, F.posexplode(F.expr(_GRAMS)).alias("p", "gram"))
    votes = grams.join(F.broadcast(known), "gram").groupBy(key, "notice", "size", (F.col("p") - F.col("t")).alias("d"))
    diagonals = votes.agg(F.collect_set("t").alias("places"))
    by_place = f"partition by {key}, notice order by d"
    runs = diagonals.withColumn("new", F.expr(f"int(coalesce(d - lag(d) over ({by_place}) > {MAX_SHIFT}, true))"))
    runs = runs.withColumn("run", F.expr(f"sum(new) over ({by_place})"))
    spans = runs.groupBy(key, "notice", "size", "run").agg(
        F.flatten(F.collect_list("places")).alias("places"), F.min("d").alias("least"), F.max("d").alias("most"))
    # A word of the notice counts once, however many parts of the span have it.
    words = F.flatten(F.transform("places", lambda t: F.sequence(t, t + GRAM_WORDS - 1)))
    covered = F.size(F.array_distinct(words)) >= F.col("size") * MIN_COVERED
    texts = with_words(table, "notice").select("notice", F.array_join("words", " ").alias("text")).join(
        table.select("notice", "label"), "notice")
    # The place of the whole notice, also where its first or last words are changed.
    return spans.where(covered & (F.col("most") - F.col("least") <= F.col("size") / 2)).join(
        F.broadcast(texts), "notice").select(
        key, "label", F.col("text").alias("notice"), F.greatest("least", F.lit(0)).alias("first_word"),
        (F.col("most") + F.col("size")).alias("end_word"))


#: How much of each span's notice differs from the words that stand there.
_COMPARED = """
transform(coalesce(spans, array()), s -> named_struct('label', s.label, 'different',
  levenshtein(array_join(slice(words, s.first_word + 1, s.end_word - s.first_word), ' '), s.notice)
  / char_length(s.notice)))
"""


def scan_licenses(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Licenses of each document: one row per row of ``docs``.

    n_base counts the places of PHRASES; first_word and last_word are their
    least and greatest start, NULL without any.  labels adds those of the
    notices found.  score is 1 with a phrase, else the share of the best
    notice's letters that are the same, else 0.  A NULL text counts as empty.
    Other columns of ``docs`` are left out.
    """
    starts = []
    for phrase, label in PHRASES:
        words = phrase.split()
        here = " and ".join(f"words[i + {k}] = '{w}'" for k, w in enumerate(words))
        starts.append(f"""transform(
            filter(sequence(0, greatest(0, size(words) - {len(words)})),
                   i -> size(words) >= {len(words)} and {here}),
            i -> named_struct('at', i, 'label', '{label}'))""")
    places = F.when(F.array_contains("words", "license"), F.expr(f"concat({', '.join(starts)})")).otherwise(
        F.expr("cast(array() as array<struct<at: int, label: string>>)"))
    found = notice_spans(docs, key=key).groupBy(F.col(key).alias("_key")).agg(
        F.collect_set(F.struct("label", "notice", "first_word", "end_word")).alias("spans"))
    base = with_words(docs, key).select(key, "words", places.alias("places"))
    # Few documents have notices, so the words of the others need no shuffle.
    near = base.join(sized_broadcast(materialize(found)), F.col(key).eqNullSafe(F.col("_key")), "left").withColumn(
        "near", F.filter(F.expr(_COMPARED), lambda s: s["different"] <= MAX_DIFFERENT))
    return near.select(
        key, F.size("words").cast("long").alias("n_words"),
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.at").cast("long").alias("first_word"),
        F.array_max("places.at").cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("places.label")), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("places.label", "near.label")), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(1 - F.array_min("near.different"), F.lit(0.0))).alias("score"),
    )

"""License notices in documents, found by voting on diagonals.

Every run of ``GRAM`` words of a document is joined to the places of known
notices that have the same run.  Hits of one copy of a notice lie at the same
offset between document and notice, its diagonal; a word more or less moves
the rest to a neighbouring one.  Diagonals near each other are merged, and
the span that they make is checked against the notice's whole wording.
Everything is a Spark expression; only the notices' runs are sent to all tasks.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Words in a run.
GRAM = 4
#: Diagonals up to so many words apart belong to one copy of a notice.
MOST_SHIFT = 3
#: A license is found where so much of a notice's words stand.
LEAST_SHARE = 0.8
#: Everything but digits, letters and characters beyond ASCII parts words; capitals are lowered first.
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that name a license by themselves, as lower-case words.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Notices by which works are commonly put under a license.
NOTICES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction"),
    ("mit", "Released under the MIT License"),
    ("mit", "Licensed under the MIT License"),
    ("apache-2", "Licensed under the Apache License, Version 2.0"),
    ("apache-2", "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("gpl-2", "Licensed under the GNU General Public License, version 2"),
    ("gpl-2", "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2"),
    ("gpl-3", "Licensed under the GNU General Public License, version 3"),
    ("gpl-3", "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3"),
    ("lgpl", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
    ("cc-by", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-sa", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
]


def license_words(text: Column) -> Column:
    """The words of a text, A-Z lower-cased; none for null."""
    low = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.array_remove(F.split(low, NOT_WORD), "")


def _runs(rows: DataFrame, words: str, place: str) -> DataFrame:
    """Each run of ``GRAM`` words as ``run``, a hash, with the place of its first word."""
    later = [F.slice(words, k + 1, F.greatest(F.size(words) - k, F.lit(0))).alias(f"w{k}") for k in range(1, GRAM)]
    zipped = F.arrays_zip(F.col(words).alias("w0"), *later)
    others = [c for c in rows.columns if c != words]
    runs = rows.where(F.size(words) >= GRAM).select(*others, F.posexplode(zipped).alias(place, "w"))
    return runs.where(f"w.w{GRAM - 1} is not null").select(*others, place, F.xxhash64(*[f"w.w{k}" for k in range(GRAM)]).alias("run"))


def _covered(places: Column) -> Column:
    """How many words the runs at ``places``, sorted, cover."""
    gaps = F.zip_with(F.slice(places, 2, F.size(places)), places, lambda after, at: F.coalesce(F.least(after - at, F.lit(GRAM)), F.lit(GRAM)))
    return F.aggregate(gaps, F.lit(0), lambda a, gap: a + gap)


def notice_spans(documents: DataFrame, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """Where notices stand: ``key, license, first, last, share``.

    ``documents`` has columns ``key`` and ``text``.  ``share`` is the part of
    the notice's words found from word ``first`` to word ``last``; spans of
    any share are returned.  Of notices that begin alike, those with the
    greatest share at a place are given, so that versions are told apart.
    Rows that repeat a key and text count once.  Notices need ``GRAM`` words
    at least.
    """
    known = documents.sparkSession.createDataFrame([(k, *n) for k, n in enumerate(notices)], "notice int, license string, text string")
    known = known.select("notice", "license", license_words(F.col("text")).alias("words")).withColumn("length", F.size("words"))
    places = _runs(known, "words", "there")
    hits = _runs(documents.select("key", license_words(F.col("text")).alias("words")), "words", "here").join(F.broadcast(places), "run")
    votes = hits.groupBy("key", "notice", "license", "length", (F.col("here") - F.col("there")).alias("diagonal")).agg(F.collect_set("there").alias("places"))
    copies = Window.partitionBy("key", "notice").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(copies) > MOST_SHIFT, F.lit(True))
    votes = votes.withColumn("apart", apart.cast("int")).withColumn("copy", F.sum("apart").over(copies))
    spans = votes.groupBy("key", "notice", "license", "length", "copy").agg(
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("places")))).alias("places"),
        F.min(F.col("diagonal") + F.array_min("places")).alias("first"),
        F.max(F.col("diagonal") + F.array_max("places") + GRAM - 1).alias("last"),
    )
    share = _covered(F.col("places")) / F.greatest("length", F.col("last") - F.col("first") + 1)
    fullest = F.max("share").over(Window.partitionBy("key", "first"))
    return spans.withColumn("share", share).withColumn("fullest", fullest).where("share = fullest").select("key", "license", "first", "last", "share")


def phrase_places(line: Column, phrases: dict[str, str] = PHRASES) -> dict[str, Column]:
    """Where whole phrases stand in ``line``, words joined by spaces: ``n_places``, ``first_word``, ``last_word`` and ``phrase_labels``.

    A null line has none.  No phrase may end in the first words of one.
    """
    whole = lambda p: rf"(?<![^ ])(?:{p})(?![^ ])"
    any_phrase = whole("|".join(phrases))
    places = F.regexp_count(line, F.lit(any_phrase))
    words_before = lambda start: (F.length(start) - F.length(F.replace(start, F.lit(" "), F.lit("")))).cast("long")
    labels = F.array_compact(F.array(*[F.when(F.regexp_like(line, F.lit(whole(p))), label) for p, label in phrases.items()]))
    return {
        "n_places": F.coalesce(places, F.lit(0)).cast("long"),
        "first_word": F.when(places > 0, words_before(F.regexp_extract(line, f"^(.*?){any_phrase}", 1))),
        "last_word": F.when(places > 0, words_before(F.regexp_extract(line, f"^(.*){any_phrase}", 1))),
        "phrase_labels": F.array_sort(F.array_distinct(labels)),
    }


def scan_licenses(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", least_share: float = LEAST_SHARE) -> DataFrame:
    """The licenses that each document names or states: one row per row of ``documents``.

    ``n_words``, the places of telling phrases (``n_places``, ``first_word``,
    ``last_word``, ``phrase_labels``), all ``labels``, sorted, and ``score``:
    1 with a phrase, else the greatest share of a notice found.  A null or
    empty text has no words and no labels.
    """
    key = F.xxhash64(documents[id_column], documents[text_column])
    rows = documents.select(documents[id_column].alias("id"), key.alias("key"), documents[text_column].alias("text"))
    spans = notice_spans(rows.select("key", "text"))
    found = spans.groupBy("key").agg(
        F.collect_set(F.when(F.col("share") >= least_share, F.col("license"))).alias("stated"), F.max("share").alias("share")
    )
    named = rows.select("id", "key", license_words(F.col("text")).alias("words"))
    named = named.select("id", "key", F.size("words").cast("long").alias("n_words"), F.array_join("words", " ").alias("line"))
    maybe = reduce(Column.__or__, [F.contains("line", F.lit(p)) for p in PHRASES])  # most texts need no regular expression
    named = named.withColumn("line", F.when(maybe, F.col("line")))
    named = named.select("id", "key", "n_words", *[c.alias(n) for n, c in phrase_places(F.col("line")).items()])
    both = F.array_sort(F.array_union("phrase_labels", F.coalesce("stated", F.array().cast("array<string>"))))
    return named.join(found, "key", "left").select(
        F.col("id").alias(id_column), "n_words", "n_places", "first_word", "last_word", "phrase_labels", both.alias("labels"),
        F.when(F.col("n_places") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )

"""Phrases, hard negatives and license notices against plain Python versions."""

from __future__ import annotations

import random
import re
from collections import Counter
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventpanel.llm.collocations import mine_collocations
from eventpanel.llm.hard_negatives import mine_hard_negatives, whole_steps
from eventpanel.llm.licenses import PHRASES, scan_licenses

LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def plain_collocations(rows, least, most_phrases):
    counts, total = {}, Counter()
    for lang, text in rows:
        found = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            found.update(tuple(words[i : i + k]) for i in range(len(words)) for k in range(1, 6) if i + k <= len(words))
    result = []
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        parts = lambda p: {p[i : i + k] for k in range(2, len(p)) for i in range(len(p) - k + 1)}
        covered = {part for p, a in phrases.items() for part in parts(p) if a >= phrases[part]}
        ranked = []
        for p in phrases.keys() - covered:
            score, k = min((1000 * f[p] * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:most_phrases], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(result)


@pytest.mark.parametrize("group_suffixes", [1_000_000, 50])
def test_collocations_equal_plain_counts(spark, group_suffixes):
    rng = random.Random(5)
    words = ["the", "The", "of", "é", "New", "york", "city", "\x0b", "a", "b", "İ", "x" * 300]
    text = lambda: "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ", "]) for _ in range(rng.randrange(60)))
    rows = [(rng.choice(["en", "de", None]), text()) for _ in range(150)]
    rows += [("en", "one hot passage that many texts share")] * 40 + [(None, None), ("fr", ""), ("fr", " \t."), ("en", "the of " * 3000)]
    documents = spark.createDataFrame([(*r, "other") for r in rows], "lang string, text string, word string")
    mined = mine_collocations(spark, documents, least=6, most_phrases=30, group_suffixes=group_suffixes)
    assert sorted(map(tuple, mined.collect())) == plain_collocations(rows, 6, 30)
    assert mine_collocations(spark, documents.limit(0)).count() == 0


def plain_negatives(rows):
    result = []
    for i, label, vector in rows:
        if i % 5:
            continue
        scored = sorted((-int(vector @ v), j, m) for j, m, v in rows if j != i)
        for positive, j, _ in [s for s in scored if s[2] == label][:5]:
            fits = [s for s in scored if s[2] != label and 50 * -positive <= 100 * -s[0] <= 95 * -positive]
            result += [(i, j, rank, k, -positive, -score) for rank, (score, k, _) in enumerate(fits[:3], 1)]
    return sorted(result)


def test_hard_negatives_equal_all_products(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(300, 70)) + 2 * rng.normal(size=(4, 70))[rng.integers(0, 4, 300)]
    vectors[200:230] = vectors[200]  # ties
    rows = [(i, int(rng.integers(0, 3)), v.tolist()) for i, v in enumerate(vectors)]
    odd = [(400, None, rows[0][2]), (405, 1, None), (410, 1, [1.0, None]), (415, 1, [float("nan")]), (420, 1, [float("inf")]), (None, 1, rows[0][2])]
    table = spark.createDataFrame([*rows, *rows[:20], *odd], "id long, label int, embedding array<double>")
    mined = mine_hard_negatives(spark, table.withColumn("vector", whole_steps(F.col("embedding"))), F.col("id") % 5 == 0)
    whole = [(i, label, np.floor(256 * np.array(v)).astype(int)) for i, label, v in rows]
    assert sorted(map(tuple, mined.collect())) == plain_negatives(whole)
    none = mine_hard_negatives(spark, table.limit(0).withColumn("vector", whole_steps(F.col("embedding"))), F.col("id") % 5 == 0)
    assert none.count() == 0


def test_license_phrases_equal_plain_search(spark):
    rng = random.Random(9)
    words = ["under", "the", "MIT", "license", "Apache", "License,", "Version", "2.0", "CC", "BY-NC", "by", "nc", "K", "éa", "mİt", "\n"]
    texts = ["".join(rng.choice(words) + rng.choice([" ", "-", ". "]) for _ in range(rng.randrange(80))) for _ in range(300)]
    texts += ["under the mit license " * 3, "Apache License, Version 2.0", "apache license version 20", None, "", "word " * 50_000 + "cc-by-nc"]
    documents = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] * 2, "doc_id long, text string, license string")
    found = scan_licenses(documents).collect()
    assert len(found) == 2 * len(texts)
    for row in found:
        known = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (texts[row.doc_id] or "").translate(LOWER))
        places = [(i, label) for p, label in PHRASES.items() for i in range(len(known)) if known[i : i + len(p.split())] == p.split()]
        starts = [i for i, _ in places]
        expected = (len(known), len(places), min(starts, default=None), max(starts, default=None), sorted({label for _, label in places}))
        assert (row.n_words, row.n_places, row.first_word, row.last_word, row.phrase_labels) == expected
        assert set(row.phrase_labels) <= set(row.labels) and 0 <= row.score <= 1


def test_license_notices_are_found_with_small_changes(spark):
    long_notice = (
        "Redistribution and use in source and binary forms, with or without any modification, "
        "are permitted provided that the following conditions are met"
    )
    texts = {
        "This work is licensed under the GNU General Public License, version 3.": ["gpl-3"],
        "This work is licensed under the GNU General Public License, version 2.": ["gpl-2"],
        f"Some words first. {long_notice}: more words.": ["bsd"],
        "The license of the car was granted under the terms of the city.": [],
        "Redistribution and use in source": [],
    }
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = {row.doc_id: row.labels for row in scan_licenses(documents).collect()}
    assert labels == dict(enumerate(texts.values()))

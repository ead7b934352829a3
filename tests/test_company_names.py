"""Name matching against a comparison of all pairs."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from eventpanel.plans.company_names import company_name_matches, plain_name


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_plain_names_drop_case_signs_and_legal_forms(spark):
    names = {
        "  Acme  Defence, Corp. ": "acme defence",
        "ACME DEFENCE CO. LTD": "acme defence",
        "Müller-Waffen A.G.": "müller waffen",
        "Company Inc.": "",
        "Disco": "disco",
        "Sa Pa": "sa pa",
        "...": "",
    }
    rows = spark.createDataFrame([(n,) for n in names], "name string").select("name", plain_name(F.col("name")).alias("plain")).collect()
    assert {r.name: r.plain for r in rows} == names


def test_no_match_within_two_edits_is_lost(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abé") for _ in range(rng.randrange(1, 9)))
    left, right = sorted({word() for _ in range(150)}), sorted({word() for _ in range(150)})
    table = lambda names: spark.createDataFrame([(n,) for n in [*names, None, "Inc."]], "company_name string")
    found = company_name_matches(table(left), table(right), table(right[:5] * 2)).collect()
    expected = set()
    for a in left:
        distances = {b: edits(a, b) for b in right}
        least = min(distances.values())
        expected |= {(a, b, d, 2 * (b in right[:5])) for b, d in distances.items() if d == least <= 2}
    assert {(r.company_name, r.quoted_name, r.edits, r.quote_rows) for r in found} == expected and len(found) == len(expected)

"""Companies that the arms screen and the price feeds spell differently.

Names are compared in a plain form without case, punctuation and legal form,
by the number of single-character edits between them.  Two names within
``n`` edits have one of ``n + 1`` consecutive parts of the one unchanged in
the other, moved by ``n`` places at most, so only names that share such a
part are compared, and no match is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words for a company's legal form, dropped from the end of its name.
LEGAL_FORMS = ("corp", "corporation", "inc", "incorporated", "ltd", "limited", "co", "company", "plc", "ag", "sa")


def plain_name(name: Column) -> Column:
    """``name`` in lower case, without full stops and legal forms, its words parted by single spaces."""
    spaced = F.regexp_replace(F.replace(F.lower(name), F.lit("."), F.lit("")), r"[^\p{L}\p{M}\p{Nd}]+", " ")
    return F.regexp_replace(F.btrim(spaced), rf"(?:(?:^| )(?:{'|'.join(LEGAL_FORMS)}))+$", "")


def _parts(plain: Column, edits: int) -> Column:
    """The name's ``edits + 1`` consecutive parts, with its length and their places."""
    size = F.length(plain)
    at = lambda k: F.floor(size * k / (edits + 1)).cast("int")
    part = lambda k: F.struct(size.alias("size"), F.lit(k).alias("part"), F.substring(plain, at(k) + 1, at(k + 1) - at(k)).alias("text"))
    return F.array(*[part(k) for k in range(edits + 1)])


def _possible_parts(plain: Column, edits: int) -> Column:
    """Every part that a name within ``edits`` of this one may share with it."""

    def shared(size: Column) -> Column:
        at = lambda k: F.floor(size * k / (edits + 1)).cast("int")
        shifts = [(k, F.greatest(at(k) + move, F.lit(0))) for k in range(edits + 1) for move in range(-edits, edits + 1)]
        return F.array(
            *[
                F.struct(size.alias("size"), F.lit(k).alias("part"), F.substring(plain, start + 1, at(k + 1) - at(k)).alias("text"))
                for k, start in shifts
            ]
        )

    sizes = F.sequence(F.greatest(F.length(plain) - edits, F.lit(1)), F.length(plain) + edits)
    return F.array_distinct(F.flatten(F.transform(sizes, shared)))


def company_name_matches(unmatched: DataFrame, quoted: DataFrame, quote_rows: DataFrame, edits: int = 2) -> DataFrame:
    """The closest quoted names within ``edits`` of each unmatched screen name; ties all stay.

    All inputs have ``company_name``; ``quote_rows`` has one row for each
    usable quote.  Names without any letter or digit but their legal form
    match nothing.
    """
    plain = plain_name(F.col("company_name")).alias("plain")
    left = unmatched.select("company_name", plain).where("plain != ''")
    right = quoted.select(F.col("company_name").alias("quoted_name"), plain.alias("quoted_plain")).where("quoted_plain != ''")
    left_parts = left.select("*", F.explode(_possible_parts(F.col("plain"), edits)).alias("shared"))
    right_parts = right.select("*", F.explode(_parts(F.col("quoted_plain"), edits)).alias("shared"))
    distance = F.levenshtein("plain", "quoted_plain", edits)
    pairs = left_parts.join(right_parts, "shared").withColumn("edits", distance).where("edits >= 0")
    closest = pairs.groupBy("company_name").agg(F.min("edits").alias("edits"))
    rows = quote_rows.groupBy(F.col("company_name").alias("quoted_name")).agg(F.count("*").alias("quote_rows"))
    matches = pairs.select("company_name", "quoted_name", "edits").distinct().join(closest, ["company_name", "edits"])
    return matches.join(rows, "quoted_name", "left").select(
        "company_name", "quoted_name", "edits", F.coalesce("quote_rows", F.lit(0)).alias("quote_rows")
    )

"""SimHash fingerprints of documents and the search for near ones.

Every pair of neighbouring words votes on each bit of the fingerprint with a
sign from its hash and a weight from its length, so documents that share most
of their wording agree in most bits.  Everything is a Spark expression: the
words are exploded and their votes summed by Spark's own aggregation, which
combines them before the shuffle.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 64
#: Two bits, 32 apart, are counted in one long: each half holds up to four thousand million votes.
HALVES = 0x0000000100000001
LOW_HALF = 0xFFFFFFFF
#: Words are runs of characters other than ASCII white space.
SPACES = r"[\x20\x09-\x0D]+"
MOST_WEIGHT = 8


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), SPACES), lambda w: w != "")


def simhash(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, fingerprint)``: 64 bits as a long, for each distinct id.

    Terms are pairs of neighbouring words, case ignored; a document of one
    word has that word as its term.  A term weighs its length in characters,
    8 at most.  Ties count as 0, and a null or empty text has fingerprint 0.
    Equal texts have equal fingerprints.  Rows that repeat an id count as one
    document.
    """
    words = documents.select(documents[id_column].alias("id"), _words(documents[text_column]).alias("words"))
    # Each word is exploded with its neighbour by pairing the list with itself, one word on.
    pairs = words.select("id", F.explode_outer(F.arrays_zip(F.col("words").alias("a"), F.slice("words", 2, F.greatest(F.size("words") - 1, F.lit(1))).alias("b"))).alias("p"), F.size("words").alias("n"))
    terms = pairs.where("p.b is not null or n <= 1").select(
        "id",
        F.xxhash64("p.a", "p.b").alias("hash"),
        F.when(F.col("n") == 0, 0).otherwise(F.least(F.length("p.a") + F.coalesce(F.length("p.b"), F.lit(0)), F.lit(MOST_WEIGHT))).cast("long").alias("weight"),
    )
    votes = [F.sum(F.shiftrightunsigned("hash", k).bitwiseAND(F.lit(HALVES)) * F.col("weight")).alias(f"v{k}") for k in range(BITS // 2)]
    summed = terms.groupBy("id").agg(F.sum("weight").alias("total"), *votes)
    bits = F.lit(0).cast("long")
    for k in range(BITS // 2):
        low, high = F.col(f"v{k}").bitwiseAND(F.lit(LOW_HALF)), F.shiftrightunsigned(f"v{k}", 32)
        for votes_for, place in ((low, k), (high, k + 32)):
            bit = 1 << place if place < 63 else -(1 << 63)
            bits = bits.bitwiseOR(F.when(2 * votes_for > F.col("total"), F.lit(bit)).otherwise(F.lit(0)).cast("long"))
    return summed.select(F.col("id").alias(id_column), bits.alias("fingerprint"))


def distance(a: Column, b: Column) -> Column:
    """The number of bits in which two fingerprints differ."""
    return F.bit_count(a.bitwiseXOR(b))


def likeness(a: Column, b: Column) -> Column:
    """The share of equal bits, 0 to 1."""
    return 1 - distance(a, b) / F.lit(float(BITS))


def near_pairs(fingerprints: DataFrame, radius: int = 3, blocks: int = 6) -> DataFrame:
    """``(a, b, bits)``: all pairs of different fingerprints, ``a < b``, that differ in at most ``radius`` bits.

    ``fingerprints`` has a column ``fingerprint``; repeats and nulls are
    ignored.  The bits are cut into ``blocks``; fingerprints within the
    radius agree in at least ``blocks - radius`` of them, so there is a table
    for each choice of so many blocks, keyed by their bits.  A pair that
    meets in several tables is given by the first alone.
    """
    if not 0 <= radius < blocks:
        raise ValueError("radius must be from 0 to blocks - 1")
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [sum(1 << b for b in range(lo, hi)) for lo, hi in zip(edges, edges[1:])]
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    tables = [signed(sum(masks[i] for i in chosen)) for chosen in combinations(range(blocks), blocks - radius)]
    own = fingerprints.select("fingerprint").where("fingerprint is not null").distinct()
    keyed = own.select("fingerprint", F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in tables])).alias("table", "key"))
    a = keyed.select(F.col("fingerprint").alias("a"), "table", "key")
    b = keyed.select(F.col("fingerprint").alias("b"), "table", "key")
    bits = distance(F.col("a"), F.col("b"))
    agree = F.array(*[F.col("a").bitwiseXOR(F.col("b")).bitwiseAND(F.lit(m)) == 0 for m in tables])
    met = a.join(b, ["table", "key"]).where((F.col("a") < F.col("b")) & (bits <= radius))
    return met.where(F.array_position(agree, True) == F.col("table") + 1).select("a", "b", bits.alias("bits"))

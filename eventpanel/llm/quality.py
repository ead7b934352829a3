"""Quality rules: documents whose make-up diverges from their language's.

Two histograms describe a document: its characters by class, and how often it
uses its language's most common words.  Both are compared to the mean
histograms of the language by Jensen-Shannon distance.  Short documents say
little, so a distance only counts from a minimum length on.  Everything is a
Spark expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpanel.sources.store import materialize
from eventpanel.sources.tables import new_run_dir

SPACE_CHAR = r"[\x20\x09-\x0D]"
#: Character classes; characters in none of them, mostly small letters, form one more.
CHAR_CLASSES = (r"\p{Lu}", r"[0-9]", r"[.,;:?'\x22()\-]", r"[#*$%&|<>]", r"!", SPACE_CHAR)
SYMBOLS = 3
#: The most frequent words of each language, in falling order.
COMMON_WORDS = {
    "en": "the of and to a in is that it was for are on with from this by or".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem ein eine".split(),
    "fr": "de la le et les des en un du une que est pour qui dans par sur au".split(),
    "es": "de la que el en y los se del las por un para con no una su al".split(),
}
#: A document may differ so far from its language, in characters and in common words.  A text without any
#: common word is about 0.33 from its language, and nearly all labelled good ones are nearer than 0.30.
MOST_CHAR_DISTANCE = 0.25
MOST_WORD_DISTANCE = 0.30
#: Shorter documents are not judged by their characters, or by their common words.
LEAST_CHARS = 40
LEAST_WORDS = 50


def _repeated_words(hashes: Column, n: Column) -> Column:
    """Words that lie in a 5-word window found twice or more, from the words' hashes (a column, not an expression)."""
    keys = F.transform(F.sequence(F.lit(0), n - 5), lambda i: F.xxhash64(*[hashes[i + k] for k in range(5)]))
    return F.when(n >= 5, keys)


def document_features(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """Counts that describe each document: one row per row of ``documents``.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``char_counts`` (by class) and ``word_counts`` (of
    the language's common words, then of all others; null for a language
    without a list).  A null text has no words.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    common = F.create_map(*[F.lit(x) if isinstance(x, str) else F.array(*map(F.lit, x)) for pair in COMMON_WORDS.items() for x in pair])
    rows = documents.select(documents[id_column].alias("id"), documents[text_column].alias("text"), documents[lang_column].alias("lang"))
    rows = rows.select(
        "id",
        "lang",
        F.length(text).alias("n_chars"),
        F.filter(F.split(text, SPACE_CHAR + "+"), lambda w: w != "").alias("words"),
        F.filter(F.split(text, "\n"), lambda x: F.length(F.btrim(x, F.lit(" \t\x0b\x0c\r"))) > 0).alias("lines"),
        F.array(*[F.regexp_count(text, F.lit(c)).cast("long") for c in CHAR_CLASSES]).alias("classes"),
        F.element_at(common, F.col("lang")).alias("common"),
    )
    rows = rows.select(
        "id",
        "lang",
        "n_chars",
        "classes",
        "common",
        F.size("words").alias("n"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
        F.filter(F.transform("words", F.lower), lambda w: F.array_contains("common", w)).alias("used"),
    )
    rows = rows.withColumn("keys", _repeated_words(F.col("hashes"), F.col("n")))
    rows = rows.withColumn("repeats", F.size("keys") > F.size(F.array_distinct("keys")))
    # Only texts in which some window repeats are sorted to find where.
    places = F.sort_array(F.transform("keys", lambda k, i: F.struct(k.alias("k"), i.alias("i"))))
    rows = rows.withColumn("sorted", F.when(F.col("repeats"), places))
    last = F.size("sorted") - 1
    same = lambda x, j: ((j > 0) & (F.get("sorted", j - 1)["k"] == x["k"])) | ((j < last) & (F.get("sorted", j + 1)["k"] == x["k"]))
    rows = rows.withColumn("found", F.sort_array(F.transform(F.filter("sorted", same), lambda x: x["i"])))
    covered = F.aggregate(
        "found",
        F.struct(F.lit(-5).alias("last"), F.lit(0).cast("long").alias("total")),
        lambda a, p: F.struct(p.alias("last"), (a["total"] + F.least(F.lit(5), p - a["last"])).alias("total")),
        lambda a: a["total"],
    )
    counts = F.transform("common", lambda c: F.size(F.filter("used", lambda w: w == c)).cast("long"))
    n_chars = F.col("n_chars").cast("long")
    return rows.select(
        "id",
        "lang",
        F.col("n").cast("long").alias("n_words"),
        (n_chars - F.get("classes", F.lit(len(CHAR_CLASSES) - 1))).alias("word_chars"),
        F.get("classes", F.lit(SYMBOLS)).alias("n_symbols"),
        "n_dup_lines",
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.concat("classes", F.array(n_chars - F.aggregate("classes", F.lit(0).cast("long"), lambda a, c: a + c))).alias("char_counts"),
        F.concat(counts, F.array((F.col("n") - F.size("used")).cast("long"))).alias("word_counts"),
    )


def _shares(counts: Column) -> Column:
    total = F.aggregate(counts, F.lit(0).cast("long"), lambda a, c: a + c)
    return F.when(total > 0, F.transform(counts, lambda c: c / total))


def jensen_shannon(p: Column, q: Column) -> Column:
    """The Jensen-Shannon distance of two histograms of shares, 0 to 1."""
    part = lambda x, m: F.when(x > 0, x * F.log2(x / m)).otherwise(0.0)
    terms = F.zip_with(p, q, lambda x, y: part(x, (x + y) / 2) + part(y, (x + y) / 2))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, t: a + t) / 2, F.lit(0.0)))


def language_references(features: DataFrame) -> DataFrame:
    """``(lang, char_reference, word_reference)``: the mean shares over all documents of each language."""
    shares = features.select("lang", F.lit("char").alias("kind"), _shares(F.col("char_counts")).alias("s")).unionByName(
        features.select("lang", F.lit("word").alias("kind"), _shares(F.col("word_counts")).alias("s"))
    )
    means = shares.select("lang", "kind", F.posexplode("s").alias("i", "share")).groupBy("lang", "kind", "i").agg(F.avg("share").alias("share"))
    lists = means.groupBy("lang", "kind").agg(F.transform(F.sort_array(F.collect_list(F.struct("i", "share"))), lambda x: x["share"]).alias("r"))
    return lists.groupBy("lang").agg(
        F.max(F.when(F.col("kind") == "char", F.col("r"))).alias("char_reference"),
        F.max(F.when(F.col("kind") == "word", F.col("r"))).alias("word_reference"),
    )


def judge_quality(
    spark: SparkSession,
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    lang_column: str = "lang",
    most_char_distance: float = MOST_CHAR_DISTANCE,
    most_word_distance: float = MOST_WORD_DISTANCE,
) -> DataFrame:
    """Each document's counts, distances and verdict (``kept``).

    ``base_failed`` marks documents of under 10 words, or with more than a
    fifth of their words in repeated 5-word windows.  The others are kept
    unless a distance is above its limit.  A null language is a language of
    its own, with characters alone compared.  Null texts fail; repeated rows
    are judged alike.
    """
    features = materialize(spark, document_features(documents, id_column, text_column, lang_column), new_run_dir(spark, "judge_quality"))
    references = language_references(features).withColumnRenamed("lang", "known")
    judged = features.join(F.broadcast(references), F.col("lang").eqNullSafe(F.col("known")), "left")
    judged = judged.select(
        F.col("id").alias(id_column),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        ((F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))).alias("base_failed"),
        jensen_shannon(_shares(F.col("char_counts")), F.col("char_reference")).alias("char_distance"),
        jensen_shannon(_shares(F.col("word_counts")), F.col("word_reference")).alias("word_distance"),
    )
    odd_chars = (F.col("word_chars") >= LEAST_CHARS) & (F.col("char_distance") > most_char_distance)
    odd_words = (F.col("n_words") >= LEAST_WORDS) & (F.col("word_distance") > most_word_distance)
    return judged.withColumn("kept", ~F.col("base_failed") & ~F.coalesce(odd_chars, F.lit(False)) & ~F.coalesce(odd_words, F.lit(False)))

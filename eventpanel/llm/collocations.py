"""Phrases whose words stand together far more often than by chance.

Phrases are counted in suffix trees, cut off at the length of the longest
phrase.  No tree is built over all texts: suffixes are shared out by their
first words (vertical partitioning).  A prefix that is too frequent for one
group's memory is extended word by word until its suffixes fit, so each group
holds whole subtrees and builds them by itself.  The number of suffixes below
a node, summed over its leaves, is the frequency of the node's phrase.

Words are carried as 64-bit hashes; their texts are joined back at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventpanel.sources.store import materialize
from eventpanel.sources.tables import new_run_dir

#: Words of the longest phrase, and so the depth of the trees.
DEPTH = 5
#: No phrase goes on beyond one of these characters; words are parted by spaces and tabs.
PIECE_END = r"[.,;:!?\x0A-\x0D]"
#: Texts are cut in runs of about this many bytes.
RUN_BYTES = 4_000_000
#: Suffixes that a group may hold, some 50 bytes each.
GROUP_SUFFIXES = 1_000_000
#: Every so many suffixes one is looked at to see which prefixes are too frequent for a group.
WEIGHED = 512
#: A prefix is extended if it has more than this part of a group's suffixes.
LARGE_PART = 4
#: A task adds up its counts of words whenever it has so many.
KEPT_WORDS = 1_000_000
#: Phrases of a language are ranked in so many parts first.
PARTS = 256
#: A suffix as it is sent to its group: its words' hashes, 0 behind its end, and how often it was found.
SUFFIX = np.dtype([("words", np.uint64, DEPTH), ("n", np.uint32), ("whole", np.uint8)])
CODEC = "zstd"


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array, np.ndarray]]:
    """``(lang, words, pieces)`` for runs of pieces: the words and the piece that each is in."""
    for batch in batches:
        langs = batch.column(0).dictionary_encode()
        for code, lang in enumerate(langs.dictionary.to_pylist()):
            texts = batch.column(1).filter(pc.equal(langs.indices, code))
            pieces = pc.split_pattern_regex(pc.ascii_lower(texts), PIECE_END).flatten()
            run = np.cumsum(pc.binary_length(pieces).to_numpy()) // RUN_BYTES
            limits = [*np.flatnonzero(np.diff(run, prepend=-1)), len(pieces)]
            for first, last in zip(limits, limits[1:]):
                split = pc.split_pattern(pc.replace_substring(pieces.slice(first, last - first), "\t", " "), " ")
                words = split.flatten()
                real = pc.greater(pc.binary_length(words), 0)
                yield lang, words.filter(real), pc.list_parent_indices(split).filter(real).to_numpy()


def _hashes(lang: str, words: pa.Array) -> np.ndarray:
    """A hash of each word, different for each language and never 0."""
    seed = xxhash.xxh64_intdigest(lang)
    return np.array([xxhash.xxh64_intdigest(w, seed) or 1 for w in words.to_pylist()], np.uint64)


def _prefix_hashes(suffixes: np.ndarray) -> np.ndarray:
    """For each row of word hashes, one hash of its first word, one of its first two, and so on."""
    sums = np.zeros_like(suffixes)
    total = np.zeros(len(suffixes), np.uint64)
    for k in range(suffixes.shape[1]):
        total = (total ^ suffixes[:, k]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
        sums[:, k] = total
    return sums


def _near_order(prefixes: np.ndarray) -> np.ndarray:
    """A number for each suffix that brings equal ones together, and those with the same first words near each other."""
    part = lambda k, bits: prefixes[:, k] >> np.uint64(64 - bits)
    return part(0, 20) << np.uint64(44) | part(1, 20) << np.uint64(24) | part(-1, 24)


def _suffixes(codes: np.ndarray, pieces: np.ndarray) -> np.ndarray:
    """The next ``DEPTH`` codes from each word on, as columns; -1 behind the end of its piece."""
    n = len(codes)
    columns = np.full((DEPTH, n), -1, np.int32)
    for k in range(min(DEPTH, n)):
        inside = pieces[k:] == pieces[: n - k]
        columns[k, : n - k][inside] = codes[k:][inside]
    return columns


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often a task's texts have each word, and each of their weighed prefixes of more words."""
    kept: list[pa.Table] = []
    for lang, words, pieces in _runs(batches):
        if not len(words):
            continue
        counts = words.value_counts()
        kept.append(pa.table({"lang": pa.array([lang] * len(counts)), "word": counts.field(0), "n": counts.field(1)}))
        if sum(map(len, kept)) > KEPT_WORDS:
            yield from _added_up(kept)
            kept = []
        places = _suffixes(np.arange(len(words), dtype=np.int32), pieces)[:, ::WEIGHED].T
        hashes = _hashes(lang, words.take(pa.array(places.clip(min=0).ravel()))).reshape(places.shape)
        prefixes = _prefix_hashes(np.where(places < 0, np.uint64(0), hashes))
        for k in range(1, DEPTH - 1):
            found, n = np.unique(prefixes[places[:, k] >= 0, k], return_counts=True)
            none = pa.nulls(len(found), pa.string())
            yield _counted(np.full(len(found), k + 1), found, n * WEIGHED, none, none)
    if kept:
        yield from _added_up(kept)


def _added_up(kept: list[pa.Table]) -> Iterator[pa.RecordBatch]:
    """The counts of equal words added up, with their hashes."""
    counted = pa.concat_tables(kept).group_by(["lang", "word"]).aggregate([("n", "sum")])
    for lang in counted["lang"].unique().to_pylist():
        rows = counted.filter(pc.equal(counted["lang"], lang)).combine_chunks()
        words = rows["word"].combine_chunks()
        yield _counted(np.ones(len(rows)), _hashes(lang, words), rows["n_sum"].to_numpy(), rows["lang"].combine_chunks(), words)


def _counted(length: np.ndarray, hashes: np.ndarray, counts: np.ndarray, langs: pa.Array, words: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(length.astype(np.int32)), pa.array(hashes.view(np.int64)), pa.array(counts.astype(np.int64)), langs, words],
        ["length", "hash", "n", "lang", "word"],
    )


def _pack(suffixes: np.ndarray) -> bytes:
    """Suffixes column by column, compressed: near ones share their first words."""
    columns = [suffixes["words"].T, suffixes["n"], suffixes["whole"]]
    return pa.compress(b"".join(np.ascontiguousarray(c).tobytes() for c in columns), CODEC, asbytes=True)


def _unpack(packed: pa.Buffer, n: int) -> np.ndarray:
    data, suffixes = pa.decompress(packed, n * SUFFIX.itemsize, CODEC), np.zeros(n, SUFFIX)
    suffixes["words"] = np.frombuffer(data, np.uint64, n * DEPTH).reshape(DEPTH, n).T
    suffixes["n"] = np.frombuffer(data, np.uint32, n, 8 * n * DEPTH)
    suffixes["whole"] = np.frombuffer(data, np.uint8, n, (8 * DEPTH + 4) * n)
    return suffixes


def shared_suffixes(texts: DataFrame, large: np.ndarray, groups: int) -> DataFrame:
    """All suffixes of two words or more, by group: ``group, size, suffixes``.

    ``large`` has the hashes of prefixes too frequent for one group, sorted.
    The shortest prefix that isn't decides the group; nodes of fewer words
    than it has (``whole``) may have suffixes in other groups as well.  Equal
    suffixes of a run are kept once, with their number.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, pieces in _runs(batches):
            if not len(words):
                continue
            coded = words.dictionary_encode()
            codes, hashes = coded.indices.to_numpy(), _hashes(lang, coded.dictionary)
            columns = _suffixes(codes, pieces)
            rows = columns.T[columns[1] >= 0]
            if not len(rows):
                continue
            prefixes = _prefix_hashes(np.where(rows < 0, np.uint64(0), hashes[rows]))
            order = np.argsort(_near_order(prefixes))
            rows = rows[order]
            first = np.flatnonzero(np.r_[True, (rows[1:] != rows[:-1]).any(axis=1)])
            prefixes, found = prefixes[order[first]], np.zeros(len(first), SUFFIX)
            found["words"] = np.where(rows[first] < 0, np.uint64(0), hashes[rows[first]])
            found["n"] = np.diff(np.r_[first, len(rows)])
            if len(large):
                is_large = large[np.searchsorted(large, prefixes[:, :-1]).clip(max=len(large) - 1)] == prefixes[:, :-1]
                found["whole"] = np.argmin(np.c_[is_large, np.zeros(len(first), bool)], axis=1)
            found["whole"] += 1
            group = (prefixes[np.arange(len(first)), found["whole"] - 1] % np.uint64(groups)).astype(np.int32)
            order = np.argsort(group, kind="stable")
            limits = np.flatnonzero(np.diff(group[order], prepend=-1))
            parts = np.split(order, limits[1:])
            packed = pa.array([_pack(found[part]) for part in parts], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(group[order][limits]), pa.array(list(map(len, parts)), pa.int32()), packed], ["group", "size", "suffixes"])

    return texts.mapInArrow(cut, "group int, size int, suffixes binary")


def subtree_counts(suffixes: DataFrame, least: int) -> DataFrame:
    """``phrase, n`` for the nodes of each group's subtrees: ``phrase`` holds the words' hashes.

    ``suffixes`` has one partition for each group.  Nodes that lie in one
    group whole are left out below ``least``; those of large prefixes may
    come from several groups, each with its part.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [_unpack(part.as_buffer(), n.as_py()) for batch in batches for n, part in zip(batch.column(1), batch.column(2))]
        if not parts:
            return
        leaves = np.concatenate(parts)
        leaves = leaves[np.lexsort(leaves["words"].T[::-1])]
        words, n, new = leaves["words"], leaves["n"].astype(np.int64), np.zeros(len(leaves), bool)
        new[0] = True
        new[1:] = words[1:, 0] != words[:-1, 0]
        for length in range(2, DEPTH + 1):
            new[1:] |= words[1:, length - 1] != words[:-1, length - 1]
            nodes = np.flatnonzero(new)
            totals = np.add.reduceat(n, nodes)
            kept = (words[nodes, length - 1] != 0) & ((totals >= least) | (length < leaves["whole"][nodes]))
            phrases = words[nodes[kept], :length].astype(">u8")
            yield pa.RecordBatch.from_arrays([pa.array([p.tobytes() for p in phrases], pa.binary()), pa.array(totals[kept])], ["phrase", "n"])

    return suffixes.mapInArrow(count, "phrase binary, n long")


def count_phrases(
    spark: SparkSession, documents: DataFrame, least: int, group_suffixes: int = GROUP_SUFFIXES
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Words ``(phrase, lang, word, n)``, longer phrases ``(phrase, n)`` and languages ``(lang, total)``.

    ``documents`` has ``lang`` and ``text`` without nulls.  Words and phrases
    are those that occur ``least`` times or more; ``phrase`` holds 8 bytes
    for each word.
    """
    run_dir = new_run_dir(spark, "count_phrases")
    counted = documents.mapInArrow(_word_counts, "length int, hash long, n long, lang string, word string")
    counted = counted.groupBy("length", "hash", "lang", "word").agg(F.sum("n").alias("n"))
    counted = materialize(spark, counted, f"{run_dir}/counted")
    words = counted.where((F.col("length") == 1) & (F.col("n") >= least))
    langs = counted.where("length = 1").groupBy("lang").agg(F.sum("n").alias("total"))
    total = langs.agg(F.sum("total")).first()[0] or 0
    groups = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // group_suffixes))
    large = counted.where(F.col("n") * (LARGE_PART * groups) > total).select("length", "hash").collect()  # at most LARGE_PART * groups of a length
    alone = np.array([h for length, h in large if length == 1], np.int64).view(np.uint64)
    others = np.array([h for length, h in large if length > 1], np.int64).view(np.uint64)
    large_prefixes = np.sort(np.concatenate([_prefix_hashes(alone[:, None])[:, 0], others]))
    suffixes = shared_suffixes(documents, large_prefixes, groups).repartitionById(groups, "group")
    nodes = subtree_counts(suffixes, least).groupBy("phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    key = F.unhex(F.lpad(F.hex("hash"), 16, "0")).alias("phrase")
    return words.select(key, "lang", "word", "n"), materialize(spark, nodes, f"{run_dir}/phrases"), langs


def _part(first: Column | int, length: Column | int) -> Column:
    """``length`` words of ``phrase`` from word ``first`` on."""
    return F.substring("phrase", F.lit(8) * first + 1, F.lit(8) * length)


def mine_collocations(
    spark: SparkSession,
    documents: DataFrame,
    least: int = 100,
    most_phrases: int = 2000,
    text_column: str = "text",
    lang_column: str = "lang",
    group_suffixes: int = GROUP_SUFFIXES,
) -> DataFrame:
    """The phrases of 2 to 5 words that hold together best: ``lang, rank, phrase, a, l, r, n, score``.

    Words are parted by spaces and tabs, and A-Z are lower-cased; no phrase
    goes on beyond ``.,;:!?`` or a line end.  A phrase found ``a`` times,
    ``least`` or more, is cut after each of its words; with parts found ``l``
    and ``r`` times among the ``n`` words of its language, a cut scores
    1000 * a * n / (l * r), rounded down.  The weakest cut counts, the first
    of equal ones.  Phrases that only occur inside a longer one are left out.
    Each language gives its first ``most_phrases`` by score, then ``a``, then
    the phrase itself.

    A null text is empty, and documents without a language form the language
    ``und``.  Repeated rows count as often as they come.
    """
    lang, text = F.coalesce(documents[lang_column], F.lit("und")), F.coalesce(documents[text_column], F.lit(""))
    words, phrases, langs = count_phrases(spark, documents.select(lang.alias("lang"), text.alias("text")), least, group_suffixes)
    counts = words.select("phrase", "n").unionByName(phrases)
    size = (F.octet_length("phrase") / 8).cast("int")

    longer = phrases.where(size > 2).withColumn("length", F.explode(F.sequence(F.lit(2), size - 1)))
    longer = longer.withColumn("first", F.explode(F.sequence(F.lit(0), size - F.col("length"))))
    inside = longer.groupBy(_part(F.col("first"), F.col("length")).alias("phrase")).agg(F.max("n").alias("longest"))
    free = phrases.join(inside, "phrase", "left").where("longest is null or longest < n").select("phrase", F.col("n").alias("a"))

    spelled = free.select("phrase", F.posexplode(F.transform(F.sequence(F.lit(0), size - 1), lambda i: _part(i, 1))).alias("i", "one"))
    spelled = spelled.join(words.select(F.col("phrase").alias("one"), "lang", "word"), "one").groupBy("phrase")
    spelled = spelled.agg(F.min("lang").alias("lang"), F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("i", "word"))), lambda x: x["word"]), " ").alias("text"))

    cuts = free.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1)))
    cuts = cuts.select("phrase", "a", "k", _part(0, F.col("k")).alias("left"), _part(F.col("k"), size - F.col("k")).alias("right"))
    cuts = cuts.join(counts.select(F.col("phrase").alias("left"), F.col("n").alias("l")), "left")
    cuts = cuts.join(counts.select(F.col("phrase").alias("right"), F.col("n").alias("r")), "right")
    cuts = cuts.join(spelled, "phrase").join(langs, "lang")
    score = F.expr("(cast(1000 * a as decimal(38, 0)) * total) div (cast(l as decimal(38, 0)) * r)")
    scored = cuts.groupBy("phrase", "lang", "text", "a", "total").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    order = [F.desc("cut.score"), F.desc("a"), "text"]
    # A language may have most of all phrases, so the best of each part are found first.
    part = Window.partitionBy("lang", F.pmod(F.hash("phrase"), F.lit(PARTS))).orderBy(*order)
    best = scored.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= most_phrases)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= most_phrases)
    return best.select("lang", F.col("rank").cast("long").alias("rank"), F.col("text").alias("phrase"), "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")

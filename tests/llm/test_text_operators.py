"""The text operators on small tables with odd rows, against plain Python versions."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventpanel.llm import queries
from eventpanel.llm.fingerprints import distance, near_pairs, simhash
from eventpanel.llm.line_dedup import dedup_lines
from eventpanel.llm.mixing import mix_documents, schedule_mix, share_targets
from eventpanel.llm.near_duplicates import near_duplicate_groups
from eventpanel.llm.packing import best_fit_decreasing, pack_documents, word_vocabulary
from eventpanel.llm.quality import COMMON_WORDS, document_features, judge_quality
from eventpanel.llm.resharding import cheapest_flow, reshard, rewrite_affected
from eventpanel.llm.token_counts import byte_vocabulary, chunked_count, count_tokens, offset_tokenizer
from eventpanel.llm.tokens import piece_lookup, plain_pieces, spaced_pieces, tokenizer_of, vocabulary_text

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, size string, row string"


@pytest.fixture(scope="module")
def rows():
    """Invented texts: random ones, copies, edited copies, shared lines, and odd ones.  Extra columns have clashing names."""
    source = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    text = lambda n: " ".join(source.choice(words) for _ in range(n))
    texts = [text(source.randint(1, 120)) for _ in range(40)]
    original = text(90).split()
    for _ in range(12):  # copies with some words changed, so that not all pairs are near
        edited = list(original)
        for _ in range(source.randint(0, 2)):
            edited[source.randrange(90)] = "changed" + str(source.random())
        texts.append(" ".join(edited))
    texts += [texts[0]] * 3 + [f"Shared LINE \nown {i}\n\nshared line" for i in range(12)]
    texts += [None, "", " \n\t", "one", "ONE", "two words", " nbsp \U0001f600 emoji", "x" * 5000, text(6000)]
    return [(i, t, source.choice(["en", "de", None]), source.choice(["a", "b", None]), "s", "r") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def odd_documents(spark, rows):
    """The same with a repeated row and a row without any value."""
    return spark.createDataFrame([*rows, rows[5], (None,) * 6], SCHEMA)


def test_operators_take_empty_and_odd_tables(spark, documents, odd_documents):
    empty, n = documents.limit(0), odd_documents.count()
    words, letters = word_vocabulary(), byte_vocabulary()
    operators = [
        lambda d: reshard(spark, d, F.lit(0), [1.0, 1.0]),
        lambda d: pack_documents(spark, d, words).where("start = 0"),
        lambda d: schedule_mix(spark, d),
        lambda d: dedup_lines(spark, d),
        lambda d: judge_quality(spark, d),
        lambda d: near_duplicate_groups(spark, d),
        lambda d: count_tokens(d, letters),
    ]
    for operator in operators:
        assert operator(empty).count() == 0
        assert operator(odd_documents).count() == n
    assert simhash(empty).count() == 0
    assert simhash(odd_documents).count() == n - 1  # one for each id


def test_flow_moves_the_fewest_bytes():
    source = random.Random(1)
    for _ in range(50):
        n = source.randint(1, 5)
        supply = [source.randint(0, 20) for _ in range(n)]
        cuts = sorted(source.randint(0, sum(supply)) for _ in range(n - 1))
        demand = [b - a for a, b in zip([0, *cuts], [*cuts, sum(supply)])]
        flow = cheapest_flow(supply, demand, lambda i, j: int(i != j))
        assert [sum(v for (i, _), v in flow.items() if i == k) for k in range(n)] == supply
        assert [sum(v for (_, j), v in flow.items() if j == k) for k in range(n)] == demand
        assert sum(v for (i, j), v in flow.items() if i != j) == sum(max(0, s - d) for s, d in zip(supply, demand))


def test_resharding_balances_bytes_and_rewrites_what_changed(spark, documents, tmp_path):
    placed = reshard(spark, documents, F.pmod("doc_id", F.lit(2)), [1.0] * 3)
    shards = defaultdict(list)
    for r in placed.collect():
        shards[r.shard].append((r.slot, r.size))
    assert all(sorted(slot for slot, _ in s) == list(range(len(s))) for s in shards.values())
    largest = max(size for s in shards.values() for _, size in s)
    sizes = [sum(size for _, size in s) for s in shards.values()]
    assert len(sizes) == 3 and max(sizes) - min(sizes) <= largest
    affected = rewrite_affected(spark, placed, str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert written.count() == placed.where(F.col("shard").isin(affected)).count()


def test_best_fit_decreasing_takes_the_tightest_window():
    lengths = np.random.default_rng(2).integers(1, 65, 500)
    place, offset = best_fit_decreasing(lengths, 64)
    room, expected = [], np.zeros(500, int)
    for i in np.argsort(-lengths, kind="stable"):
        fits = [r for r in room if r >= lengths[i]]
        expected[i] = min(fits) if fits else 64
        if fits:
            room.remove(min(fits))
        room.append(expected[i] - lengths[i])
    assert (64 - offset == expected).all() and len(set(place)) == len(room)


def test_packing_holds_every_token_once(spark, documents, rows):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = {r[0]: [*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 1] for r in rows}
    pieces, windows = defaultdict(int), defaultdict(list)
    for p in pack_documents(spark, documents, word_vocabulary()).collect():
        part = ids[p.doc_id][p.start : p.start + p.length]
        assert p.ids == part and p.doc_tokens == len(ids[p.doc_id])
        pieces[p.doc_id] += len(part)
        windows[p.sequence_id].append((p.offset, p.length))
    assert pieces == {i: len(x) for i, x in ids.items()}
    for window in windows.values():
        window.sort()
        assert [o for o, _ in window] == [sum(n for _, n in window[:i]) for i in range(len(window))]
        assert sum(n for _, n in window) <= 2048


def test_packed_figures_have_a_checksum_of_each_pieces_ids(spark, documents, tmp_path):
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    whole = {(p.doc_id, p.start): zlib.crc32(np.array(p.ids, "<u4").tobytes()) for p in pack_documents(spark, documents, word_vocabulary()).collect()}
    figures = queries.pack_sequences(spark, str(tmp_path))
    assert figures.columns == ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    assert {(p.doc_id, p.start): p.ids_crc32 for p in figures.collect()} == whole


def test_simhash_depends_on_words_and_finds_all_near_pairs(spark, documents, rows):
    found = simhash(documents)
    prints = {r.doc_id: r.fingerprint for r in found.collect()}
    by_text = defaultdict(set)
    for r in rows:
        by_text[r[1] or ""].add(prints[r[0]])
    assert all(len(x) == 1 for x in by_text.values()) and len(set(prints.values())) > 30
    values = sorted(set(prints.values()))
    apart = lambda a, b: bin((a ^ b) & (2**64 - 1)).count("1")
    expected = {(a, b) for i, a in enumerate(values) for b in values[i + 1 :] if apart(a, b) <= 12}
    pairs = near_pairs(found, radius=12, blocks=14).collect()
    assert {(p.a, p.b) for p in pairs} == expected and len(pairs) == len(expected) > 0
    assert all(p.bits == apart(p.a, p.b) for p in pairs)
    assert spark.range(1).select(distance(F.lit(-1), F.lit(0))).first()[0] == 64


def test_targets_share_what_full_sources_cannot_take():
    assert share_targets({"a": 10, "b": 100, None: 0}, {"a": 5, "b": 1, None: 9}, 60, 2) == {"a": 20, "b": 40, None: 0}


def test_mix_meets_its_targets_in_order(spark, documents, rows):
    planned = schedule_mix(spark, documents).collect()
    source_of, totals = {r[0]: r[3] for r in rows}, defaultdict(int)
    longest = defaultdict(int)
    for p in planned:
        assert p.taken in (0, p.size, 2 * p.size)
        totals[source_of[p.doc_id]] += p.taken
        longest[source_of[p.doc_id]] = max(longest[source_of[p.doc_id]], p.size)
    for p in planned:
        assert abs(totals[source_of[p.doc_id]] - p.target) <= longest[source_of[p.doc_id]]
    mixed = Counter(r.doc_id for r in mix_documents(spark, documents).collect())
    assert mixed == {p.doc_id: p.passes for p in planned if p.passes}
    assert sorted(planned) == sorted(schedule_mix(spark, documents.repartition(5)).collect())


def test_mix_of_equal_rows_is_the_planned_one(spark):
    """A hundred equal rows, of which some are taken twice, beside a larger source."""
    rows = [(1, "a b c", "s")] * 100 + [(i, "a b c d", "t") for i in range(2, 202)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    planned, mixed = schedule_mix(spark, documents).collect(), mix_documents(spark, documents).collect()
    passes = Counter()
    for p in planned:
        passes[p.doc_id] += p.passes
    assert Counter(r.doc_id for r in mixed) == +passes and passes[1] > 100
    few = schedule_mix(spark, documents, budget_share=0.3).where("doc_id = 1").agg(F.sum("passes")).first()[0]
    assert 0 < few < 100
    assert sum(r.doc_id == 1 for r in mix_documents(spark, documents, budget_share=0.3).collect()) == few


@pytest.mark.parametrize("keep_first", [False, True])
def test_shared_lines_go_from_every_document(spark, documents, rows, keep_first):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    texts = {r[0]: r[1] or "" for r in rows}
    shared = Counter(k for t in texts.values() for k in {key(x) for x in t.split("\n")} if k)
    left = Counter()
    for r in dedup_lines(spark, documents, keep_first=keep_first).collect():
        lines = texts[r.row.doc_id].split("\n")
        kept = [x for x in lines if shared[key(x)] < 10]
        assert r.n_lines == len(lines)
        if keep_first:
            left.update(key(x) for x in r.row.text.split("\n"))
        else:
            assert (r.row.text, r.n_dropped) == ("\n".join(kept), len(lines) - len(kept))
    assert not keep_first or left["shared line"] == 1


def test_quality_counts_and_verdicts(spark, documents, rows):
    features = {r.id: r for r in document_features(documents).collect()}
    verdicts = {r.doc_id: r for r in judge_quality(spark, documents).collect()}
    for i, text, *_ in rows:
        text = text or ""
        words = WORD.findall(text)
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        seen, repeated = Counter(windows), set()
        for k, window in enumerate(windows):
            if seen[window] > 1:
                repeated.update(range(k, k + 5))
        lines = [x for x in text.split("\n") if WORD.search(x)]
        f = features[i]
        assert (f.n_words, f.word_chars, f.n_dup_lines, f.n_repeat_words) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert verdicts[i].base_failed == (len(words) < 10 or 5 * len(repeated) > len(words))
        assert not (verdicts[i].kept and verdicts[i].base_failed)


def test_near_duplicates_are_linked_as_by_brute_force(spark, documents, rows):
    def shingles(text):
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {r[0]: shingles(r[1]) for r in rows}
    group = {i: i for i in sets}
    for _ in sets:  # labels spread along links until none changes
        for i, a in sets.items():
            for j, b in sets.items():
                if a and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
        if all(group[group[i]] == group[i] for i in group):
            break
    found = near_duplicate_groups(spark, documents).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), group[i]) for i, s in sets.items()}


def test_token_counts_are_the_librarys(spark, documents, rows):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for r in count_tokens(documents, byte_vocabulary()).collect():
        text = rows[r.doc_id][1] or ""
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(tokenizer.encode(text, add_special_tokens=False).ids))


def test_chunks_are_joined_at_stable_places():
    tokenizer, source = offset_tokenizer(byte_vocabulary()), random.Random(8)
    for _ in range(60):
        text = "".join(source.choice(["a", "the ", "  ", "\n", "é", "7", "<|endoftext|>", "x" * 90, "'s", "\U0001f600"]) for _ in range(200))
        assert chunked_count(tokenizer, text, chunk=100, overlap=10) == len(tokenizer.encode(text, add_special_tokens=False).ids)


def test_whole_texts_survive_hashing(spark, documents, rows):
    kept = {r.doc_id: r.h for r in dedup_lines(spark, documents, least_documents=10**6).select("row.doc_id", F.sha2("row.text", 256).alias("h")).collect()}
    assert kept == {r[0]: hashlib.sha256((r[1] or "").encode()).hexdigest() for r in rows}


def test_long_texts_without_common_words_are_rejected(spark):
    """Invented texts: prose with a third of common words, and lists of names alone."""
    source = random.Random(5)
    names = ["".join(source.choice("abcdefghijklmnoprstuw") for _ in range(6)) for _ in range(500)]
    prose = [" ".join(source.choice(COMMON_WORDS["en"] if source.random() < 0.33 else names) for _ in range(200)) for _ in range(40)]
    lists = [" ".join(source.sample(names, 60)) for _ in range(4)]
    table = spark.createDataFrame([(i, t, "en") for i, t in enumerate(prose + lists)], "doc_id long, text string, lang string")
    assert {r.doc_id for r in judge_quality(spark, table).where("not kept").collect()} == {40, 41, 42, 43}


@pytest.mark.parametrize(("name", "cut"), [("word_bpe_49k.json", plain_pieces), ("byte_bpe_50k.json", spaced_pieces)])
def test_pieces_have_the_librarys_tokens(name, cut):
    rng = random.Random(1)
    signs = [*"İIiıK\u0307\u0301éÉßaBz1².,'-’ñσΣﬁ漢😀!Ts\xad\x1c\tǄ", "."]
    vocabulary = vocabulary_text(name)
    lookup, tokenizer = piece_lookup(vocabulary, list), tokenizer_of(vocabulary)
    for _ in range(50_000):
        text = "".join(rng.choice(signs) for _ in range(rng.randrange(1, 9))) + rng.choice(["", ".", ",", " ", "., x"])
        assert [i for piece in cut(text) if piece for i in lookup[piece]] == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_rewritten_shards_keep_a_column_named_shard(spark, documents, tmp_path):
    named = documents.withColumn("shard", F.lit("own"))
    placed = reshard(spark, named, F.lit(0), [1.0, 1.0])
    assert rewrite_affected(spark, placed, str(tmp_path / "new")) == [0, 1]
    written = spark.read.parquet(str(tmp_path / "new"))
    assert written.where("shard = 'own'").count() == documents.count()
    assert written.select("shard_").distinct().count() == 2

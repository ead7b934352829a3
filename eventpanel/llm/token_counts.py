"""Token counts of whole texts, however long, by overlap resynchronisation.

A tokenizer's memory and time grow with the text it is given, so a huge text
is encoded in overlapping chunks.  A chunk may start inside a word and is
then wrong at first.  The split rule of a byte-level vocabulary only looks
ahead, so from any place where two chunks both end a word, their tokens are
the same as those of the whole text: the counts are spliced there.  Where an
overlap has no such place, as in an endless run of letters, it is widened.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, processors

from eventpanel.llm.tokens import piece_lookup, spaced_pieces, vocabulary_text

#: Texts of more characters are counted in chunks.
CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256


def word_ends(encoding) -> tuple[list[int], list[int]]:
    """Where the words of an encoded chunk end, and the tokens up to there."""
    words, offsets = encoding.word_ids, encoding.offsets
    last = [i for i in range(len(words)) if i + 1 == len(words) or words[i + 1] != words[i]]
    return [offsets[i][1] for i in last], [i + 1 for i in last]


def chunked_count(tokenizer: Tokenizer, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """The number of tokens of ``text``, from chunks of about ``chunk`` characters.

    ``tokenizer`` has to report untrimmed offsets (see ``offset_tokenizer``).
    """
    margin = 1 + max((len(t.content) for t in tokenizer.get_added_tokens_decoder().values()), default=0)
    total, start, end = 0, 0, min(len(text), chunk)
    ends, counts = word_ends(tokenizer.encode(text[:end], add_special_tokens=False))
    begun = 0  # tokens of the left chunk that are already in total
    while end < len(text):
        width = max(overlap, 2 * margin)
        while True:
            right_start = max(start, end - width)
            right_end = min(len(text), right_start + max(chunk, 2 * width))
            right_ends, right_counts = word_ends(tokenizer.encode(text[right_start:right_end], add_special_tokens=False))
            # Word ends of the left chunk too near its own end may be due to the cut.
            first, last = bisect_right(ends, right_start - start), bisect_right(ends, end - start - margin)
            shared = None
            for i in range(last - 1, first - 1, -1):
                place = start + ends[i] - right_start
                j = bisect_left(right_ends, place)
                if j < len(right_ends) and right_ends[j] == place and counts[i] >= begun:
                    shared = i, j
                    break
            if shared or right_start == start:
                break
            width *= 2
        if shared:
            total += counts[shared[0]] - begun
            begun = right_counts[shared[1]]
        # Without a shared place the right chunk starts where the left one does and takes its place.
        start, end, ends, counts = right_start, right_end, right_ends, right_counts
    return total + (counts[-1] if counts else 0) - begun


def offset_tokenizer(vocabulary: str) -> Tokenizer:
    """A tokenizer whose offsets take in the white space before a word."""
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
    return tokenizer


def count_tokens(documents: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, n_bytes, n_tokens)`` for every document.

    ``vocabulary`` is the JSON text of a byte-level vocabulary.  No special
    tokens are added; their names inside a text count as one token, as the
    ``tokenizers`` library does by default.  A null text counts as empty:
    0 bytes and 0 tokens.  Repeated rows and null ids are kept.
    """

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup, chunks = piece_lookup(vocabulary, len), None
        for batch in batches:
            sizes, tokens = [], []
            for text in batch.column(1):
                text = text.as_py() or ""
                sizes.append(len(text.encode()))
                if len(text) > CHUNK_CHARS:
                    chunks = chunks or offset_tokenizer(vocabulary)
                    tokens.append(chunked_count(chunks, text))
                else:
                    tokens.append(sum(map(lookup.__getitem__, spaced_pieces(text))))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(tokens, pa.int64())], ["id", "n_bytes", "n_tokens"]
            )

    kind = documents.schema[id_column].dataType.simpleString()
    rows = documents.select(documents[id_column].alias("id"), documents[text_column].alias("text"))
    return rows.mapInArrow(counts, f"id {kind}, n_bytes long, n_tokens long").withColumnRenamed("id", id_column)


def byte_vocabulary(folder: str | None = None) -> str:
    """The byte-level vocabulary of 50,257 tokens."""
    return vocabulary_text("byte_bpe_50k.json", folder)

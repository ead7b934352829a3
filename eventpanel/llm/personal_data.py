"""Personal data in texts: patterns for its plain forms, and a trained tagger for the others.

The patterns find mail addresses, network addresses, card numbers and
international phone numbers.  Many are written otherwise: phone numbers
without a country code, cards of fewer digits.  A character tagger, trained
on labelled spans, reads all places with a digit or an at sign, in windows
that overlap.  Each character's tags are scored in the window that shows most
of its surroundings, and the best tags are chosen for each place as a whole,
so that a span is found whole wherever windows end.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from eventpanel.llm.tagger import Tagger, char_classes

KINDS = ("email", "ip", "card", "phone")
LOCAL_CHARS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
#: No match begins within a run of digits: one that did would have begun with the run.
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: What the tagger's spans must look like.
TAGGED = {
    "email": EMAIL,
    "ip": re.compile(r"[0-9]{1,3}(\.[0-9]{1,3}){3}"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"[+(]{0,2}[0-9][\x20()./0-9-]+[0-9]"),
}

#: The tagger reads windows of so many characters; the next begins half a window on.
WINDOW = 64
#: So many characters around each digit or at sign are read, and the words at both ends to their own ends.
MARGIN = 24
WINDOWS_AT_ONCE = 2048
SIGNAL = re.compile(r"[0-9@]")
WORD_REST = re.compile(r"\S*")
TRAINING_WINDOWS, TRAINING_STEPS = 9_000, 500


def digits_of(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(2 * d - 9 * (d > 4) for d in doubled)) % 10 == 0


def _valid(kind: str, text: str, least_card: int = 16, least_phone: int = 8) -> bool:
    if kind == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in text.split("."))
    if kind == "card":
        digits = digits_of(text)
        return least_card <= len(digits) <= 19 and passes_luhn(digits)
    return kind == "email" or least_phone <= len(digits_of(text)) <= 15


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``(kind, start, end)`` of the plain forms, by kind and start; ``kind`` counts in the order of ``KINDS``."""
    spans, after = [], 0
    at = text.find("@")
    while at >= 0:
        start = after + len(text[after:at].rstrip(LOCAL_CHARS))
        found = EMAIL.match(text, start) if start < at else None
        after = found.end() if found else at + 1
        if found:
            spans.append((0, start, after))
        at = text.find("@", after)
    for kind, pattern in enumerate((IP, CARD, PHONE), 1):
        spans += [(kind, m.start(), m.end()) for m in pattern.finditer(text) if _valid(KINDS[kind], m[0])]
    return spans


def invented_sentence(source: random.Random) -> list[tuple[str, int]]:
    """Parts of an invented sentence, with 0 or 1 more than their kind."""
    number = lambda n: "".join(source.choice("0123456789") for _ in range(n))
    letters = lambda least, most: "".join(source.choice("abcdefghijklmnopqrstuvwxyzéüñß" if source.random() < 0.1 else "etaoinshrdlu") for _ in range(source.randint(least, most)))
    word = lambda: source.choice([str, str, str, str.capitalize])(letters(1, 10)) + source.choice(["", "", "", "", ",", ".", ".\n"])

    def card() -> str:
        size = source.choice([13, 14, 15, 16, 16, 16, 19])
        digits = number(size - 1)
        digits += next(d for d in "0123456789" if passes_luhn(digits + d))
        groups = [digits[:4], digits[4:10], digits[10:]] if size in (14, 15) else [digits[i : i + 4] for i in range(0, size, 4)]
        return source.choice(["", " ", "-"]).join(groups)

    def phone() -> str:
        area, first, last = number(3), number(3), number(4)
        local = source.choice([f"({area}) {first}-{last}", f"{area}-{first}-{last}", f"{area}.{first}.{last}", f"({area}) {first} {last}", f"0{number(2)} {number(4)} {last}"])
        return source.choice(["", "", "+1 ", f"+{source.randint(20, 99)} "]) + local

    def mail() -> str:
        letters = lambda least, most: "".join(source.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(source.randint(least, most)))
        name = letters(1, 8) + source.choice(["", ".", "_", "+"]) + letters(1, 6) + source.choice(["", "."]) + source.choice(["", number(2)])
        hosts = [letters(2, 9) + source.choice(["", "", number(1), "-" + letters(2, 5)]) for _ in range(source.choice([1, 1, 2, 2, 3]))]
        return name + "@" + ".".join([*hosts, source.choice(["com", "org", "net", "co.uk", "info", "de"])])

    personal = (
        mail,
        lambda: ".".join(str(source.randint(0, 255)) for _ in range(4)),
        card,
        phone,
    )
    other = (
        lambda: f"{source.randint(1, 20)}.{source.randint(0, 20)}" + source.choice(["", f".{source.randint(0, 30)}"]),
        lambda: source.choice(["$", "€", ""]) + f"{source.randint(1, 999)}" + source.choice(["", ".00", ",000", "%", ",000,000"]),
        lambda: source.choice(["{0}-{1:02}-{2:02}", "{2:02}.{1:02}.{0}", "{1}/{2}/{0}"]).format(source.randint(1900, 2030), source.randint(1, 12), source.randint(1, 28)),
        lambda: f"{source.randint(0, 23)}:{source.randint(10, 59)}",
        lambda: source.choice(["password=", 'token = "', "id=", "sha "]) + "".join(source.choice("0123456789abcdef") for _ in range(source.randint(8, 40))),
        lambda: "AKIA" + "".join(source.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567") for _ in range(16)),
        lambda: number(source.randint(1, 12)),
        lambda: "@" + letters(3, 10),
        lambda: f"{source.randint(1900, 2030)}-{source.randint(1900, 2030)}",
        lambda: " ".join(str(source.randint(0, 99)) for _ in range(source.randint(2, 9))),
        lambda: f"ISBN 978-{number(1)}-{number(4)}-{number(4)}-{number(1)}",
    )
    parts: list[tuple[str, int]] = []
    for _ in range(30):
        chance = source.random()
        if chance < 0.18:
            kind = source.randrange(4)
            parts.append((personal[kind](), kind + 1))
            parts.append((source.choice(["", "", "", ".", ",", source.choice("!?;#$&*") * source.randint(1, 3)]), 0))
        else:
            parts.append((source.choice(other)() if chance < 0.33 else word(), 0))
        parts.append((" ", 0))
    return parts


def labelled_windows(n: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Character classes and tags of ``n`` windows cut anywhere out of invented sentences."""
    source = random.Random(seed)
    windows, tags = np.zeros((n, WINDOW), np.uint8), np.zeros((n, WINDOW), np.int64)
    for i in range(n):
        parts = invented_sentence(source)
        classes = char_classes("".join(text for text, _ in parts))
        labels = np.repeat([tag for _, tag in parts], [len(text) for text, _ in parts])
        start = source.randint(0, len(classes) - 1) if source.random() < 0.9 else 0
        part = slice(start, start + WINDOW)
        windows[i, : len(classes[part])], tags[i, : len(classes[part])] = classes[part], labels[part]
    return windows, tags


@lru_cache(maxsize=1)
def default_tagger() -> Tagger:
    """The tagger trained on the library's labelled spans."""
    tagger = Tagger.new(len(KINDS) + 1)
    tagger.train(*labelled_windows(TRAINING_WINDOWS, seed=1), steps=TRAINING_STEPS)
    return tagger


def regions_to_read(text: str) -> list[tuple[int, int]]:
    """The places, apart from one another, around all digits and at signs; none begins or ends within a word."""
    regions: list[tuple[int, int]] = []
    for m in SIGNAL.finditer(text):
        start, end = regions[-1] if regions else (0, 0)
        if regions and m.end() + MARGIN <= end:
            continue
        first = max(end, m.start() - MARGIN)
        while first > end and not text[first - 1].isspace():
            first -= 1
        if regions and first == end:
            regions.pop()
            first = start
        regions.append((first, WORD_REST.match(text, min(m.end() + MARGIN, len(text))).end()))
    return regions


def read_regions(tagger: Tagger, regions: list[np.ndarray]) -> list[np.ndarray]:
    """The tags of each region: scored in overlapping windows, chosen for the region as a whole."""
    half, quarter = WINDOW // 2, WINDOW // 4
    counts = [max(1, -(-(len(r) - half) // half)) for r in regions]
    windows = np.zeros((sum(counts), WINDOW), np.uint8)
    row = 0
    for region, count in zip(regions, counts):
        padded = np.zeros((count + 1) * half, np.uint8)
        padded[: len(region)] = region
        windows[row : row + count] = np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::half]
        row += count
    scores = np.concatenate([tagger.run(windows[i : i + WINDOWS_AT_ONCE])[0] for i in range(0, len(windows), WINDOWS_AT_ONCE)])
    joined, row = [], 0
    for region, count in zip(regions, counts):
        own = scores[row : row + count]
        middle = own[:, quarter : quarter + half].reshape(-1, own.shape[2])
        joined.append(np.concatenate([own[0, :quarter], middle, own[-1, quarter + half :]])[: len(region)])
        row += count
    limits = np.cumsum([0, *map(len, regions)])
    begins = np.zeros(limits[-1], bool)
    begins[limits[:-1]] = True
    return np.split(tagger.best_tags(np.concatenate(joined), begins), limits[1:-1])


def tagged_spans(text: str, start: int, tags: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """The valid spans of a region that begins at ``start``."""
    edges = np.flatnonzero(np.diff(tags, prepend=0, append=0))
    for first, last in zip(edges[:-1].tolist(), edges[1:].tolist()):
        kind = int(tags[first]) - 1
        if kind < 0:
            continue
        begin, end = start + first, start + last
        while begin < end and text[begin] in " \n.,;:-/)":
            begin += 1
        while end > begin and text[end - 1] in " \n.,;:-/(+":
            end -= 1
        whole = not (text[begin - 1 : begin] if begin else "").isalnum() and not text[end : end + 1].isalnum()
        if whole and TAGGED[KINDS[kind]].fullmatch(text, begin, end) and _valid(KINDS[kind], text[begin:end], 13, 10):
            yield kind, begin, end


def personal_spans(texts: list[str], tagger: Tagger) -> list[tuple[list, list]]:
    """For each text its spans by pattern, and all its spans, by kind and start."""
    places = [(i, a, b) for i, text in enumerate(texts) for a, b in regions_to_read(text)]
    more: list[list] = [[] for _ in texts]
    if places:
        tags = read_regions(tagger, [char_classes(texts[i][a:b]) for i, a, b in places])
        for (i, a, _), region in zip(places, tags):
            if region.any():
                more[i] += tagged_spans(texts[i], a, region)
    results = []
    for text, added in zip(texts, more):
        plain = pattern_spans(text)
        if added:
            taken = sorted((a, b) for _, a, b in plain)
            starts, ends = np.array([a for a, _ in taken]), np.maximum.accumulate([b for _, b in taken] or [0])
            free = lambda a, b: not (k := int(np.searchsorted(starts, b))) or ends[k - 1] <= a
            added = [span for span in added if free(span[1], span[2])]
        results.append((plain, sorted([*plain, *added])))
    return results


def find_personal_data(documents: DataFrame, tagger: Tagger | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, plain, spans)`` for every document: its spans by pattern, and all spans.

    A span has its ``kind``, ``start`` and ``end`` in characters, the end
    exclusive.  Spans are ordered by kind and start; those of the tagger
    never overlap a pattern's.  A null text has none; repeated rows and null
    ids are kept.
    """
    tagger = tagger or default_tagger()
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                spans = personal_spans([t or "" for t in part.column(1).to_pylist()], tagger)
                lists = [pa.array([[{"kind": KINDS[k], "start": a, "end": b} for k, a, b in x[i]] for x in spans], pa.list_(span)) for i in (0, 1)]
                yield pa.RecordBatch.from_arrays([part.column(0), *lists], ["id", "plain", "spans"])

    kind = documents.schema[id_column].dataType.simpleString()
    rows = documents.select(documents[id_column].alias("id"), documents[text_column].alias("text"))
    spans = "array<struct<kind:string,start:long,end:long>>"
    return rows.mapInArrow(found, f"id {kind}, plain {spans}, spans {spans}").withColumnRenamed("id", id_column)

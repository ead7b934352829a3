"""The operators with trained models: accuracy on held-out examples, and odd rows."""

from __future__ import annotations

import random
import re
import time
from collections import Counter
from itertools import product

import numpy as np
import pytest

from eventpanel.llm.main_text import default_model, extract_main_text, main_texts, pass_messages
from eventpanel.llm.page_layouts import labelled_pages
from eventpanel.llm.page_trees import parse_pages
from eventpanel.llm.personal_data import (
    KINDS,
    default_tagger,
    find_personal_data,
    invented_sentence,
    labelled_windows,
    pattern_spans,
    personal_spans,
    read_regions,
    regions_to_read,
    tagged_spans,
)
from eventpanel.llm.tagger import Tagger, char_classes

PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/a">Home</a><li><a href="/b">About us</a></ul></nav><div class="cookie-notice">We use cookies. Accept them.</div>
<article><h1>Ships &amp; harbours</h1><p>The first   <b>paragraph
of the text<br>goes on.<p>The second one, with a <a href="/c">link</a>, ends here.
<div class="comments"><p>A reader wrote this long remark about the ships and the harbour.</p></div></article>
<footer>&copy; 2020 Harbour news</footer>"""


def test_marginals_are_exact():
    """Sum-product gives the same chances as adding up all labellings."""
    forest, model = parse_pages(["<div><p>one two</p><p>three</p></div>"]), default_model()
    n = len(forest.parent)
    scores = np.bincount(forest.feature_node, model.weights[forest.feature], n)
    chances = np.zeros((n, 2))
    for code in range(2**n):
        labels = [code >> i & 1 for i in range(n)]
        score = sum(scores[i] * labels[i] + (model.pairs[int(forest.leaf[i]), labels[forest.parent[i]], labels[i]] if forest.depth[i] else 0) for i in range(n))
        for i in range(n):
            chances[i, labels[i]] += np.exp(score)
    assert np.allclose(np.exp(pass_messages(forest, model)[0]), chances / chances.sum(1, keepdims=True))


def test_main_text_of_unseen_pages():
    pages = labelled_pages(300, seed=1234)
    forest = parse_pages(pages)
    chances, _ = pass_messages(forest, default_model())
    right = [(chances[node, 1] > chances[node, 0]) == (text.lstrip("© ")[0] == "c") for _, node, text in forest.leaves]
    assert np.mean(right) > 0.97


def test_main_text_leaves_out_the_surroundings():
    expected = "Ships & harbours\nThe first paragraph of the text goes on.\nThe second one, with a link, ends here."
    assert main_texts([PAGE], default_model()) == [expected]


def test_main_text_of_odd_pages(spark):
    odd = [None, "", "   ", "<", "<p", "<!--", "<script>", "<div>" * 2000 + "deep", "a < b", PAGE, PAGE, '<a "']
    pages = spark.createDataFrame([(i, h, "clash") for i, h in enumerate(odd)], "page_id int, html string, text string")
    found = {r.row.page_id: r for r in extract_main_text(pages).collect()}
    assert len(found) == len(odd) and all(r.row.text == "clash" for r in found.values())
    assert found[0].text == found[1].text == found[2].text == "" and found[9].text == found[10].text != ""
    assert extract_main_text(pages.limit(0)).count() == 0


def test_tags_end_where_their_quotes_allow():
    """An end in quotes counts only if there is no other; markup that never ends is text."""
    pages = {
        "<p title='a > b'>one</p>": ["one"],
        "<p title='>one</p>": ["one"],
        "<p title=\"a'>one": ["one"],
        "one<!-- > <p>two": ["one"],
        "<script a='>'>no</SCRIPT >one": ["one"],
        "<script a='>one</script>two": ["one", "two"],
        "one<p two": ["one<p two"],
        "<div>one</p></section>two</div>three": ["one", "two", "three"],
    }
    forest = parse_pages(pages)
    assert [[text for page, _, text in forest.leaves if page == i] for i in range(len(pages))] == list(pages.values())


@pytest.mark.parametrize("piece", ["<script ", "<a ", "<p x='", "<a '>'", "<div>", "<div></p></section>", "</script ", "<!-"])
def test_parsing_time_grows_with_the_page(piece):
    """Broken markup of 300,000 characters, deliberately made for the test, takes no longer than many short pages of it."""
    n = 300_000 // len(piece)
    start = time.process_time()
    parse_pages([piece * 100] * (n // 100))
    short = time.process_time()
    parse_pages([piece * n])
    assert time.process_time() - short < 20 * (short - start) + 1


def test_tagger_gradient_matches_differences():
    """The slope of the likelihood, against small steps in some weights."""
    tagger = Tagger.new(3, hidden=4)
    for name in ("inputs", "recurrent", "output", "bias", "transitions"):
        setattr(tagger, name, getattr(tagger, name).astype(np.float64))
    random = np.random.default_rng(1)
    windows, tags = random.integers(0, 8, (2, 5)).astype(np.uint8), random.integers(0, 3, (2, 5))

    def likelihood() -> float:
        scores, _ = tagger.run(windows)
        total = 0.0
        for s, own in zip(scores, tags):
            paths = s[0]
            for t in range(1, len(s)):
                paths = np.logaddexp.reduce(paths[:, None] + tagger.transitions, axis=0) + s[t]
            total += s[np.arange(len(s)), own].sum() + tagger.transitions[own[:-1], own[1:]].sum() - np.logaddexp.reduce(paths)
        return total / len(windows)

    slopes = tagger.gradient(windows, tags)
    for weights, slope in zip([tagger.inputs, tagger.recurrent, tagger.output, tagger.bias, tagger.transitions], slopes):
        for place in random.integers(0, weights.size, 4):
            at = np.unravel_index(place, weights.shape)
            weights[at] += 1e-3
            above = likelihood()
            weights[at] -= 2e-3
            below = likelihood()
            weights[at] += 1e-3
            assert slope[at] == pytest.approx((above - below) / 2e-3, abs=2e-3)


def test_tagger_on_unseen_windows():
    windows, tags = labelled_windows(500, seed=4321)
    found = default_tagger().decode(windows)
    assert (found == tags).mean() > 0.95


def test_best_tags_are_those_of_each_whole_sequence():
    """Sequences decoded together, against trying all taggings of each."""
    source, tagger = np.random.default_rng(2), Tagger.new(3, hidden=4)
    tagger.transitions = source.normal(size=(3, 3)).astype(np.float32)
    for _ in range(30):
        parts = [source.normal(size=(n, 3)).astype(np.float32) for n in source.integers(1, 7, source.integers(1, 5))]
        worth = lambda s, tags: s[np.arange(len(s)), tags].sum() + tagger.transitions[tags[:-1], tags[1:]].sum()
        best = [max((np.array(tags) for tags in product(range(3), repeat=len(s))), key=lambda tags: worth(s, tags)) for s in parts]
        begins = np.concatenate([np.arange(len(s)) == 0 for s in parts])
        assert tagger.best_tags(np.concatenate(parts), begins).tolist() == np.concatenate(best).tolist()


def test_places_to_read_hold_whole_words():
    """All words are made up for the test."""
    name = "long.name." * 9
    text = f"{'word ' * 20}{name}@example.org {'word ' * 30}7{'x' * 60} end {'word ' * 20}"
    places = regions_to_read(text)
    assert len(places) == 2 and name + "@example.org" in text[slice(*places[0])] and "7" + "x" * 60 in text[slice(*places[1])]
    assert all((a == 0 or text[a - 1].isspace()) and text[b : b + 1].strip() == "" for a, b in places)
    assert regions_to_read("1" * 50_000) == [(0, 50_000)] and regions_to_read("none") == []


def test_tagger_alone_finds_what_the_patterns_do():
    """Invented addresses and numbers of each kind in plain form, in sentences that the tagger was not trained on."""
    known, found = Counter(), Counter()
    for seed in range(90_000, 90_300):
        parts = invented_sentence(random.Random(seed))
        text, ends = "".join(part for part, _ in parts), np.cumsum([len(part) for part, _ in parts]).tolist()
        labelled = {(kind - 1, end - len(part), end) for (part, kind), end in zip(parts, ends) if kind}
        places = regions_to_read(text)
        tags = read_regions(default_tagger(), [char_classes(text[a:b]) for a, b in places]) if places else []
        alone = {span for (a, _), region in zip(places, tags) for span in tagged_spans(text, a, region)}
        for span in labelled & set(pattern_spans(text)):
            known[span[0]] += 1
            found[span[0]] += span in alone
    assert all(found[kind] >= 0.9 * known[kind] > 0 for kind in range(4)), (known, found)


def test_patterns_and_tagger_find_invented_personal_data():
    """All addresses and numbers are made up for the test."""
    text = "Write to ann.b@mail.example.org or 10.0.0.7. Card 4111 1111 1111 1111, phone +1 (555) 010-9999; version 4.0.1 of 2019-05-06."
    spans = [(KINDS[k], text[a:b]) for k, a, b in pattern_spans(text)]
    assert spans == [("email", "ann.b@mail.example.org"), ("ip", "10.0.0.7"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    assert pattern_spans("a@b @c.d 1.2.3.256 x 4111111111111112 x +1 2") == []
    more = "the words before (555) 010-4477 and the words after it"
    plain, found = personal_spans([more], default_tagger())[0]
    assert plain == [] and [(KINDS[k], more[a:b]) for k, a, b in found] == [("phone", "(555) 010-4477")]


def test_spans_do_not_depend_on_where_windows_end():
    """An invented number is found at every distance from the text's start."""
    for n in range(0, 140, 7):
        text = "7 " * (n // 2) + "and then phone (555) 010-4477 again"
        found = personal_spans([text], default_tagger())[0][1]
        assert any(re.sub(r"\D", "", text[a:b]) == "5550104477" for _, a, b in found)


def test_personal_data_of_odd_rows(spark):
    texts = [None, "", "@", "1" * 20000, "+" * 50, "é@ü.de 1.1.1.1", "a@b.c", "a@b.c"]
    rows = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)] + [(None, None, None)], "doc_id int, text string, spans string")
    found = find_personal_data(rows).collect()
    assert len(found) == len(texts) + 1
    plain = {r.doc_id: [s.kind for s in r.plain] for r in found}
    assert plain[0] == plain[1] == plain[2] == plain[3] == [] and plain[5] == ["ip"] and plain[6] == plain[7] == ["email"]
    assert find_personal_data(rows.limit(0)).count() == 0

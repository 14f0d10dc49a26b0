"""Language-model scores against plain counts, and the network as a distribution, on small made-up texts."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from placeflow.llm import lm_scoring
from placeflow.llm.attention_model import BLOCK, AttentionModel

COLUMNS = "doc_id bigint, text string, row string, rare string, n string"


def language(word_list: list[str], seed: int, length: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(word_list, length))


ENGLISH, FRENCH = "the sea is cold and a wind blows over it".split(), "la mer est froide et un vent souffle dessus".split()


def made_up_texts() -> list[str | None]:
    """Texts in one of two word lists, then odd ones."""
    plain = [language((ENGLISH, FRENCH)[i % 2], i, 120) for i in range(60)]
    odd = [None, "", " \t\r\n\x0b\x0c", "ONE word 　 Ünïcode É 日本語", "x" * 30_000, "\x00 \x1c", "new " * 9_000, plain[0]]
    return plain + odd


@pytest.fixture(scope="module")
def scored(spark):
    rows = [(i, t, "clash", "clash", "clash") for i, t in enumerate(made_up_texts())]
    docs = spark.createDataFrame([*rows, (None, "the sea", *[None] * 3)], COLUMNS).repartition(4)
    scores = lm_scoring.score_documents(docs, docs.where("doc_id % 5 < 4"), steps=300)
    return {r.doc_id: r for r in scores.collect()}


def tokens(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), "\n"]


def test_counts_and_base_equal_plain_python(scored, monkeypatch):
    texts = made_up_texts()
    count = Counter(w for i, t in enumerate(texts) if i % 5 < 4 for w in tokens(t))
    total = sum(count.values())
    assert len(scored) == len(texts) + 1
    for i, text in enumerate(texts):
        found = tokens(text)
        base = sum(math.log10((count[w] + 0.5) / (total + 0.5 * (len(count) + 1))) for w in found)
        assert (scored[i].n_tokens, scored[i].n_known) == (len(found), sum(count[w] > 0 for w in found))
        assert scored[i].train_tokens == total and math.isclose(scored[i].base_score, base, rel_tol=1e-9)
        assert scored[i].score < 0 and math.isfinite(scored[i].score)


def test_network_beats_word_frequencies_on_unseen_texts(scored):
    unseen = [scored[i] for i in range(60) if i % 5 == 4]
    assert all(r.score > r.base_score for r in unseen)


def test_words_counted_by_the_join_change_nothing(spark, scored, monkeypatch):
    monkeypatch.setattr(lm_scoring, "KNOWN_WORDS", 3)
    docs = spark.createDataFrame(list(enumerate(made_up_texts())), "doc_id bigint, text string")
    for r in lm_scoring.score_documents(docs, docs.where("doc_id % 5 < 4"), steps=1).collect():
        assert r.n_known == scored[r.doc_id].n_known
        assert math.isclose(r.base_score, scored[r.doc_id].base_score, rel_tol=1e-9)


def test_network_learns_from_every_subword(spark, monkeypatch):
    # Made-up texts, most of them long; the runs hold each one's subwords and end once.
    texts = [language(ENGLISH, i, 5_000) for i in range(30)] + ["", "the sea"]
    seen = []
    train = lm_scoring._train
    monkeypatch.setattr(lm_scoring, "_train", lambda network, runs, steps: (seen.append(runs), train(network, runs, steps)))
    docs = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)
    model, _ = lm_scoring.learn(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), steps=1)
    runs = [np.frombuffer(r.classes, np.int16)[1:] for r in seen[0].orderBy("row").collect()]
    words = [w.encode() for t in texts for w in tokens(t)]
    expected = np.concatenate([model.classes[ids] for ids in model.subwords.encode(words)])
    found = np.concatenate(runs)
    assert np.array_equal(found[: len(expected)], expected) and len(found) - len(expected) < lm_scoring.WINDOW


def test_repeated_words_are_looked_up_once(monkeypatch):
    # Made-up texts with white space at the ends and between words, cut into several slices.
    texts = [None, "", "\t a  B\x0b", "É é \x1c\x00 \u3000 a", " ".join(["The sea"] * 50), "a\n\n", *made_up_texts()[:9]]
    monkeypatch.setattr(lm_scoring, "PIECE", 300)
    found = {row: [] for row in range(len(texts))}
    for words, at, lengths, rows, start in lm_scoring._slices(pa.array(texts, pa.string()).cast(pa.binary())):
        assert len(words) == len(set(words))
        for row, some in zip(rows, np.split(at, np.cumsum(lengths)[:-1])):
            found[row + start] += [words[i].decode() for i in some]
    assert found == {row: tokens(text) for row, text in enumerate(texts)}


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], COLUMNS)
    assert lm_scoring.score_documents(nothing, nothing, steps=1).count() == 0
    one = lm_scoring.score_documents(spark.createDataFrame([(1, "a b")], "doc_id bigint, text string"), nothing, steps=1)
    assert [(r.n_tokens, r.n_known, r.train_tokens) for r in one.collect()] == [(3, 0, 0)]


def test_network_gives_a_distribution_whatever_lies_ahead():
    random = np.random.default_rng(3)
    follows = random.random((20, 20))
    network = AttentionModel(follows / follows.sum(1, keepdims=True))
    network.train(random.integers(0, 20, (200, 2 * BLOCK + 1)), steps=30)
    x, first = random.integers(0, 20, (4, BLOCK)), np.array([True, False, True, False])
    total = sum(network.probability(x, np.full_like(x, c), first) for c in range(20))
    assert np.allclose(total, 1, atol=1e-4)
    later = x.copy()
    later[1, 5:] = 0
    y = np.zeros_like(x)
    before, after = network.probability(x, y, first), network.probability(later, y, first)
    assert np.allclose(before[0], after[0]) and np.allclose(before[1, :5], after[1, :5])


def test_gradients_equal_differences():
    random = np.random.default_rng(5)
    follows = random.random((9, 9))
    network = AttentionModel(follows / follows.sum(1, keepdims=True))
    network.w = {n: v + random.normal(0, 0.1, v.shape) for n, v in network.w.items()}
    x, y = random.integers(0, 9, (2, 4, BLOCK))
    first = np.array([True, False, True, False])

    def loss() -> float:
        network.finish()
        return -np.log(network.probability(x, y, first).astype(float)).mean()

    for name, gradient in network._gradients(x, y, first).items():
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        values = network.w[name]
        value, found = values[at], []
        for step in (1e-3, -1e-3):
            values[at] = value + step
            found.append(loss())
        values[at] = value
        assert math.isclose((found[0] - found[1]) / 2e-3, gradient[at], rel_tol=0.02), name

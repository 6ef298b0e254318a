"""The hidden Markov language model against sums over all paths, and on made-up text with two kinds of passages."""

import itertools
import math
import random

import numpy as np
import pytest

from ticketlens.llm import hidden_markov
from ticketlens.llm.hidden_markov import Chain

SCHEMA = "doc_id long, text string, word string, n int"


def _two_moods(seed, texts):
    """Made-up texts that stay with one of two small vocabularies."""
    draw = random.Random(seed)
    moods = [["red", "rose", "ruby"], ["blue", "sky", "sea"]]
    return [(i, " ".join(draw.choices(moods[i % 2], k=draw.randint(5, 150))), None, None) for i in range(texts)]


@pytest.fixture(scope="module")
def model(spark):
    return hidden_markov.train(spark.createDataFrame(_two_moods(1, 80), SCHEMA), states=2, rounds=15, common_words=5)


def test_forward_recursion_sums_over_all_paths():
    draw = np.random.default_rng(1)
    chain = Chain(np.array([0.3, 0.7]), np.array([[0.8, 0.2], [0.4, 0.6]]), draw.uniform(0.2, 3, (6, 2)))
    texts = [draw.integers(0, 6, n) for n in (1, 7, 4, 7)]
    for text, found in zip(texts, hidden_markov._likelihoods(texts, chain)):
        total = sum(
            chain.start[path[0]] * math.prod(chain.steps[a, b] for a, b in zip(path, path[1:]))
            * math.prod(chain.prefers[c, s] for c, s in zip(text, path))
            for path in itertools.product((0, 1), repeat=len(text)))
        assert found == pytest.approx(math.log10(total))


def test_expected_counts_equal_posteriors_of_all_paths():
    draw = np.random.default_rng(2)
    chain = Chain(np.array([0.3, 0.7]), np.array([[0.8, 0.2], [0.4, 0.6]]), np.vstack([draw.uniform(0.2, 3, (4, 2)), [1, 1]]))
    windows = np.array([[0, 3, 1, 4], [2, 2, 0, 1]])
    start, steps, states = np.zeros(2), np.zeros((2, 2)), np.zeros((2, 4))
    for window in windows:
        seen = [c for c in window if c != 4]
        paths = {p: chain.start[p[0]] * math.prod(chain.steps[a, b] for a, b in zip(p, p[1:]))
                 * math.prod(chain.prefers[c, s] for c, s in zip(seen, p)) for p in itertools.product((0, 1), repeat=len(seen))}
        for path, weight in paths.items():
            share = weight / sum(paths.values())
            start[path[0]] += share
            for a, b in zip(path, path[1:]):
                steps[a, b] += share
            for c, s in zip(seen, path):
                states[s, c] += share
    for found, expected in zip(hidden_markov._forward_backward(windows, chain), (start, steps, states)):
        assert np.allclose(found, expected)


def test_training_finds_the_two_moods_and_scores_unseen_texts_better(spark, model):
    found = hidden_markov.score(spark.createDataFrame(_two_moods(2, 20), SCHEMA), model).collect()
    assert len(found) == 20
    # Knowing the mood saves about one bit for every word.
    assert all(r.score > r.base_score + 0.2 * r.n_tokens - 2 for r in found)


def test_base_scores_and_odd_texts(spark, model):
    words = [w for _, text, *_ in _two_moods(1, 80) for w in [*text.split(), ""]]
    texts = [(1, None), (2, ""), (3, "Red\x0bROSE x \x01 sky"), (3, "Red\x0bROSE x \x01 sky"), (None, "blue"), (5, "sea new " * 30000)]
    found = hidden_markov.score(spark.createDataFrame([(*t, None, None) for t in texts], SCHEMA), model).collect()

    def expected(seen):
        return sum(math.log10((words.count(w) + 0.5) / (len(words) + 0.5 * 8)) for w in seen)

    ends = expected([""])
    want = {(1, 1, 1, ends), (2, 1, 1, ends), (None, 2, 2, ends + expected(["blue"])),
            (3, 5, 3, ends + expected(["red", "rose x", "\x01", "sky"])),
            (5, 60001, 30001, ends + 30000 * expected(["sea", "new"]))}
    assert len(found) == len(texts) and all(r.train_tokens == len(words) and r.score < 0 for r in found)
    assert {(r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 4)) for r in found} == {(*w[:3], round(w[3], 4)) for w in want}


def test_no_texts(spark):
    none = spark.createDataFrame([], SCHEMA)
    model = hidden_markov.train(none)
    assert hidden_markov.score(none, model).isEmpty()
    assert hidden_markov.score(spark.createDataFrame([(1, "new", None, None)], SCHEMA), model).first().n_known == 0

"""A hidden Markov language model over whole corpora, and exact scores of texts under it.

Every word has its smoothed share of the training tokens.  On top of that, a
chain of latent states says which classes of words are likelier at a place:
common words are classes of their own, all others share a class by their
ending.  In a state, a word's probability is its share times how much the
state prefers the word's class, so all probabilities of a state add up to one.

Word counts stay a distributed table of any size.  Tasks are sent only the
counts of the commonest words and the parameters of the chain, both bounded.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.batches import slices
from ticketlens.session import checkpoint_dir

#: The token after the last word of a text; no word is empty.
END = b""
#: Added to every word's count.
PRIOR = 0.5

#: The most words whose counts are sent to all tasks; those of the others are joined.
COMMON_WORDS = 1 << 17
#: Common words with a class of their own, and classes of all other words.
OWN_CLASSES, ENDING_CLASSES = 3072, 1024
_ENDING = 3

STATES = 8
#: Rounds of Baum-Welch over all training texts, and the run of tokens it takes as one sequence.
ROUNDS, WINDOW = 6, 64
#: Tokens of average text added to what each state has seen.
_STATE_PRIOR = 1000.0
#: Distinct words a task counts before it passes them on, and characters it handles at once.
_COUNTED, _SLICE_CHARS = 1 << 19, 1 << 23


def tokens(text: str) -> list[bytes]:
    """Words between ASCII white space, A to Z in lower case, and the end of the text."""
    return [*text.encode("utf-8", "replace").lower().split(), END]


@dataclass(frozen=True)
class Chain:
    """Probabilities of the first state, of the next one, and each state's preference for every class (last row: padding)."""

    start: np.ndarray
    steps: np.ndarray
    prefers: np.ndarray


@dataclass(frozen=True)
class HiddenMarkovModel:
    """``counts`` (word, n) holds every training word; ``common`` those sent to all tasks, the commonest first."""

    counts: DataFrame
    n_tokens: int
    n_words: int
    common: dict[bytes, int]
    chain: Chain


class _Places(dict):
    """The rank of a common word; for others a negative number that tells the class of their ending."""

    def __missing__(self, word: bytes) -> int:
        return -1 - crc32(word[-_ENDING:]) % ENDING_CLASSES


def _classes(places: np.ndarray, endings: np.ndarray) -> np.ndarray:
    """Classes of words given by ``_Places``; ``endings`` holds the ending class of every common word."""
    common = np.where(places < OWN_CLASSES, places, OWN_CLASSES + endings[np.maximum(places, 0)]) if len(endings) else places
    return np.where(places < 0, OWN_CLASSES - 1 - places, common)


def _lookup(common: Iterable[bytes]) -> tuple[_Places, np.ndarray]:
    places = _Places({word: i for i, word in enumerate(common)})
    return places, np.array([-1 - places.__missing__(word) for word in places], np.int64)


def count_words(texts: DataFrame, text: str = "text") -> DataFrame:
    """``word, n`` for every token of ``texts``; tasks add up their own words before any are shuffled."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counted: Counter = Counter()
        for frame in slices(frames, text):
            for value in frame[text]:
                counted.update(tokens(value))
            if len(counted) > _COUNTED:
                yield pd.DataFrame(counted.items(), columns=["word", "n"])
                counted.clear()
        yield pd.DataFrame(counted.items(), columns=["word", "n"])

    return texts.select(text).mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _commonest(counts: DataFrame, most: int) -> dict[bytes, int]:
    """The commonest words, as many whole steps of frequency as fit into ``most``."""
    step = F.floor(F.log2("n") * 8)
    taken, cut = 0, None
    for row in counts.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        taken += row["count"]
        if taken > most:
            break
        cut = row.step
    if cut is None:
        return {}
    rows = counts.where(step >= cut).collect()
    return {bytes(r.word): r.n for r in sorted(rows, key=lambda r: (-r.n, r.word))}


def _forward_backward(windows: np.ndarray, chain: Chain) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected first states, steps between states, and states of every class over ``windows`` of classes."""
    length, padding = windows.shape[1], len(chain.prefers) - 1
    seen = chain.prefers[windows.T]
    forward, scale = np.empty_like(seen), np.empty(seen.shape[:2], seen.dtype)
    for t in range(length):
        now = seen[t] * (forward[t - 1] @ chain.steps if t else chain.start)
        scale[t] = now.sum(axis=1)
        forward[t] = now / scale[t][:, None]
    backward, steps = np.ones_like(seen[0]), np.zeros_like(chain.steps)
    for t in range(length - 1, 0, -1):
        ahead = seen[t] * backward / scale[t][:, None]
        real = (windows[:, t] != padding).astype(seen.dtype)
        steps += chain.steps * (forward[t - 1].T @ (ahead * real[:, None]))
        forward[t] *= backward
        backward = ahead @ chain.steps.T
    forward[0] *= backward
    flat = windows.T.ravel()
    states = np.stack([np.bincount(flat, forward[:, :, s].ravel(), padding + 1) for s in range(len(chain.start))])
    return forward[0].sum(axis=0), steps, states[:, :padding]


def _fitted(windows: DataFrame, shares: np.ndarray, states: int, rounds: int) -> Chain:
    """Baum-Welch: tasks compute expected counts, Spark adds them up, and the sums give the next parameters."""
    noise = np.random.default_rng(7).uniform(0.5, 1.5, (len(shares), states))
    noise /= shares @ noise
    chain = Chain(np.full(states, 1 / states), np.full((states, states), 0.1 / states) + 0.9 * np.eye(states),
                  np.vstack([noise, np.ones(states)]))
    classes = len(shares)
    for _ in range(rounds):
        single = Chain(*[a.astype(np.float32) for a in (chain.start, chain.steps, chain.prefers)])

        def expect(frames: Iterator[pd.DataFrame], chain: Chain = single) -> Iterator[pd.DataFrame]:
            total = np.zeros(states + states * states + states * classes)
            for frame in frames:
                if len(frame):
                    rows = np.frombuffer(b"".join(frame["windows"]), np.uint16).reshape(-1, WINDOW)
                    for start in range(0, len(rows), 1 << 13):
                        parts = _forward_backward(rows[start: start + (1 << 13)], chain)
                        total += np.concatenate([p.ravel() for p in parts])
            cells = np.flatnonzero(total)
            yield pd.DataFrame({"cell": cells, "n": total[cells]})

        sums = np.zeros(states + states * states + states * classes)
        for row in windows.mapInPandas(expect, "cell int, n double").groupBy("cell").agg(F.sum("n").alias("n")).collect():
            sums[row.cell] = row.n
        start, steps = sums[:states] + 1, sums[states: states + states * states].reshape(states, states) + 1
        emitted = sums[states + states * states:].reshape(states, classes) + _STATE_PRIOR * shares
        prefers = (emitted / emitted.sum(axis=1, keepdims=True) / np.maximum(shares, 1e-300)).T
        chain = Chain(start / start.sum(), steps / steps.sum(axis=1, keepdims=True), np.vstack([prefers, np.ones(states)]))
    return chain


def train(texts: DataFrame, text: str = "text", states: int = STATES, rounds: int = ROUNDS,
          common_words: int = COMMON_WORDS) -> HiddenMarkovModel:
    """Fit the model to all of ``texts``; null texts count as empty, and no texts give a model that only knows the end."""
    checkpoint_dir(texts.sparkSession)
    counts = count_words(texts, text).checkpoint()
    size = counts.agg(F.sum("n"), F.count("n")).first()
    n_tokens, n_words = size[0] or 0, size[1]
    common = _commonest(counts, common_words)
    places, endings = _lookup(common)

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in slices(frames, text):
            rows = []
            for value in frame[text]:
                found = _classes(np.array([places[w] for w in tokens(value)], np.int64), endings).astype(np.uint16)
                rows.append(np.r_[found, np.full(-len(found) % WINDOW, OWN_CLASSES + ENDING_CLASSES, np.uint16)].tobytes())
            yield pd.DataFrame({"windows": rows})

    windows = texts.select(text).mapInPandas(encode, "windows binary").checkpoint()
    # The shares of all classes: own words from their counts, the others from sums over the whole table.
    mass = np.full(OWN_CLASSES + ENDING_CLASSES, PRIOR)
    own = list(common.values())[:OWN_CLASSES]
    mass[:len(own)] += own
    mass[len(own):OWN_CLASSES] = 0
    ending = F.crc32(F.when(F.length("word") > _ENDING, F.substring("word", -_ENDING, _ENDING)).otherwise(F.col("word"))) % ENDING_CLASSES
    for row in counts.groupBy(ending.alias("ending")).agg(F.sum(F.col("n") + PRIOR).alias("mass")).collect():
        mass[OWN_CLASSES + row.ending] += row.mass
    for word, n in list(common.items())[:OWN_CLASSES]:
        mass[OWN_CLASSES + crc32(word[-_ENDING:]) % ENDING_CLASSES] -= n + PRIOR
    shares = mass / mass.sum()
    return HiddenMarkovModel(counts, n_tokens, n_words, common, _fitted(windows, shares, states, rounds))


def _likelihoods(texts: list[np.ndarray], chain: Chain) -> np.ndarray:
    """Log10 likelihood of every sequence of classes: the forward recursion, rescaled at each token, for all texts at once."""
    lengths = np.array([len(t) for t in texts])
    order = np.argsort(-lengths, kind="stable")
    flat, starts = np.concatenate(texts), (np.cumsum(lengths) - lengths)[order]
    running = np.searchsorted(-lengths[order], -np.arange(lengths.max()), side="left")
    total, now = np.zeros(len(texts)), None
    for t, active in enumerate(running):
        ahead = chain.start if now is None else now[:active] @ chain.steps
        now = chain.prefers[flat[starts[:active] + t]] * ahead
        scale = now.sum(axis=1)
        now /= scale[:, None]
        total[:active] += np.log10(scale)
    out = np.empty(len(texts))
    out[order] = total
    return out


def score(docs: DataFrame, model: HiddenMarkovModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` for every row of ``docs``.

    ``score`` is the log10 probability of the whole text under the model,
    ``base_score`` the same from word shares alone, and ``n_known`` counts
    tokens seen in training.  Null texts count as empty; repeated rows and keys
    each get their own result; further columns are ignored.
    """
    places, endings = _lookup(model.common)
    scale = math.log10(model.n_tokens + PRIOR * (model.n_words + 1))
    logs = np.log10(np.array([*model.common.values(), 1], float) + PRIOR) - scale
    chain = model.chain

    def local(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in slices(frames, text, _SLICE_CHARS):
            classes, rare, sums = [], [], []
            for row, value in zip(frame["row"], frame[text]):
                words = tokens(value)
                found = np.array([places[w] for w in words], np.int64)
                classes.append(_classes(found, endings))
                known = found >= 0
                sums.append((len(words), int(known.sum()), float(logs[found[known]].sum())))
                rare += [(row, word, n) for word, n in Counter([words[i] for i in np.flatnonzero(~known)]).items()]
            whole = pd.DataFrame(sums, columns=["n_tokens", "n_known", "base_score"])
            # A name with a space is no word, so these rows spread over all tasks and match no count.
            yield whole.assign(row=frame["row"].to_numpy(), key=frame[key].to_numpy(), times=0,
                               word=[b" %d" % r for r in frame["row"]], chain=_likelihoods(classes, chain))
            if rare:
                yield pd.DataFrame(rare, columns=["row", "word", "times"]).assign(
                    key=None, n_tokens=0, n_known=0, base_score=0.0, chain=0.0)

    kind = docs.schema[key].dataType.simpleString()
    columns = ["row", "key", "word", "times", "n_tokens", "n_known", "base_score", "chain"]
    parts = docs.select(F.monotonically_increasing_id().alias("row"), key, text).mapInPandas(
        lambda frames: (f[columns] for f in local(frames)),
        f"row long, key {kind}, word binary, times long, n_tokens long, n_known long, base_score double, chain double")
    known = F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)
    joined = F.col("times") * (F.log10(F.coalesce("n", F.lit(0)) + PRIOR) - scale)
    return parts.join(model.counts, "word", "left").groupBy("row").agg(
        F.max("key").alias(key), F.sum("n_tokens").alias("n_tokens"), F.sum(F.col("n_known") + known).alias("n_known"),
        F.lit(model.n_tokens).cast("long").alias("train_tokens"), F.sum(F.col("base_score") + joined).alias("base_score"),
        F.sum(F.col("base_score") + joined + F.col("chain")).alias("score")).drop("row")

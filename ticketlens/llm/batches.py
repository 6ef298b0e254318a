"""Feeding whole texts to NumPy in slices of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd

#: Characters handled at once; a longer text makes a slice of its own.
SLICE_CHARS = 1 << 20

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def slices(frames: Iterable[pd.DataFrame], text: str = "text", chars: int = SLICE_CHARS) -> Iterator[pd.DataFrame]:
    """Cut frames into runs of rows with about ``chars`` characters each; null texts become empty."""
    for frame in frames:
        frame = frame.assign(**{text: frame[text].where(frame[text].notna(), "")})
        lengths = frame[text].str.len().to_numpy(dtype=np.int64)
        group = (np.cumsum(lengths) - lengths) // chars
        starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]]) if len(frame) else []
        for start, end in zip(starts, [*starts[1:], len(frame)]):
            yield frame.iloc[start:end]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all their bits look random (the splitmix64 finaliser)."""
    with np.errstate(over="ignore"):
        z = values + _MULTIPLIER
        z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return z ^ (z >> np.uint64(31))


def word_hashes(texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all white-space separated words of ``texts``, and the index of the text each belongs to.

    Words are hashed together: a running sum of bytes times powers of an odd
    number gives every word's polynomial by one subtraction.
    """
    encoded = [t.encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(b" ".join([*encoded, b""]), np.uint8)
    if not len(data):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    inside = data > 32
    edges = np.diff(np.r_[False, inside, False].astype(np.int8))
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    with np.errstate(over="ignore"):
        powers = np.full(len(data), 0x100000001B3, np.uint64)
        powers[0] = 1
        np.multiply.accumulate(powers, out=powers)
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(data.astype(np.uint64)) * powers, dtype=np.uint64)])
        # Dividing by the power at the word's start makes the hash independent of its place.
        inverse = np.uint64(pow(0x100000001B3, -1, 1 << 64))
        back = np.full(len(data), inverse, np.uint64)
        back[0] = 1
        np.multiply.accumulate(back, out=back)
        hashes = mix((total[ends] - total[starts]) * back[starts])
    bounds = np.cumsum([len(e) + 1 for e in encoded])
    return hashes, np.searchsorted(bounds, starts, side="right")


def shingles(words: np.ndarray, owner: np.ndarray, size: int, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within one text; a shorter text has one shingle of all its words."""
    counts = np.bincount(owner, minlength=rows)
    first = np.cumsum(counts) - counts
    with np.errstate(over="ignore"):
        rolled = np.zeros(len(words), np.uint64)
        place = np.arange(len(words)) - first[owner]
        for j in range(size):
            shifted = np.zeros(len(words), np.uint64)
            shifted[: len(words) - j] = words[j:]
            valid = place + j < counts[owner]
            rolled = np.where(valid, mix(rolled ^ (shifted + np.uint64(j + 1))), rolled)
    whole = place <= np.maximum(counts[owner] - size, 0)
    return rolled[whole], owner[whole]

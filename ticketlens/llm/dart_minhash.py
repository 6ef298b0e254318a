"""Near-duplicate documents by weighted MinHash signatures made with darts (DartMinHash).

A document is a set of five-word shingles weighted by how often they occur.
Each shingle owns a strip of the plane, as wide as its weight.  Darts fall on the
plane at places that only hashes decide, the same for all documents; each has a
rank and one of ``COORDINATES`` coordinates.  A coordinate's value is its
earliest dart inside the document's strips.  Two documents agree in a coordinate
with a probability equal to their weighted Jaccard similarity.  Only about
``COORDINATES * log(COORDINATES)`` darts are thrown for a document of any length.

Documents that agree in all coordinates of a band are candidates.  Their
similarity is then computed exactly from their texts.  Every text is first
compared with a few pivots of its bands' groups, which joins most copies.
Candidates that are still apart form families, and within a family all texts
are compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from ticketlens.llm.batches import mix, shingles, slices, word_hashes
from ticketlens.llm.components import connected_components
from ticketlens.session import checkpoint_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: 24 bands of 5 coordinates find a pair of similarity 0.8 with probability 0.9999.
BANDS, ROWS = 24, 5
COORDINATES = BANDS * ROWS
#: Candidates whose signatures agree in a smaller share cannot reach ``SIMILARITY``, but for 4 standard errors.
LEAST_AGREEMENT = 0.65
_RANK_UNIT = 1 / 16
#: Larger groups of a band, and larger families, are cut into blocks of about so many members or characters;
#: each pair of blocks is compared on its own.
BLOCK_MEMBERS, BLOCK_CHARS = 1024, 8_000_000


@lru_cache(maxsize=64)
def _cumulative(rate: float) -> np.ndarray:
    """Cumulative Poisson probabilities."""
    n = np.arange(int(rate + 12 * rate**0.5 + 20))
    logs = np.concatenate([[0.0], np.cumsum(np.log(np.maximum(n[1:], 1)))])
    return np.cumsum(np.exp(n * np.log(rate) - rate - logs))


def _uniform(bits: np.ndarray) -> np.ndarray:
    return (bits >> np.uint64(11)).astype(np.float64) * 2.0**-53


def earliest_darts(elements: np.ndarray, weights: np.ndarray, owner: np.ndarray, rows: int,
                   coordinates: int = COORDINATES) -> np.ndarray:
    """Ranks of the earliest dart of each coordinate for ``rows`` weighted sets; infinite for an empty set.

    The plane is cut into cells that double in width and height, each with a
    Poisson number of darts.  Ranks are searched up to a limit that gives
    enough darts for all coordinates, and further for sets that still miss one.
    """
    signature = np.full((rows, coordinates), np.inf)
    total = np.bincount(owner, weights, rows)
    limit = coordinates * (np.log(coordinates) + 3) / np.maximum(total, 1e-9)
    while len(elements):
        reach = limit[owner]
        column = 0
        while (wide := np.flatnonzero(weights > 2.0**column - 1)).size:
            level = 0
            cell = wide
            while (cell := cell[reach[cell] > (2.0**level - 1) * _RANK_UNIT]).size:
                with np.errstate(over="ignore"):
                    seed = mix(elements[cell] + np.uint64(column * 64 + level + 1) * np.uint64(0xD6E8FEB86659FD93))
                    thrown = np.searchsorted(_cumulative(2.0 ** (column + level) * _RANK_UNIT), _uniform(seed))
                    target = np.repeat(cell, thrown)
                    number = np.arange(len(target)) - np.repeat(np.cumsum(thrown) - thrown, thrown)
                    dart = mix(np.repeat(seed, thrown) + number.astype(np.uint64) + np.uint64(1))
                    place = 2.0**column - 1 + 2.0**column * _uniform(mix(dart ^ np.uint64(1)))
                    rank = (2.0**level - 1 + 2.0**level * _uniform(mix(dart ^ np.uint64(2)))) * _RANK_UNIT
                inside = (place < weights[target]) & (rank < reach[target])
                target, rank, dart = target[inside], rank[inside], dart[inside]
                np.minimum.at(signature, (owner[target], (dart % np.uint64(coordinates)).astype(np.int64)), rank)
                level += 1
            column += 1
        short = np.isinf(signature).any(axis=1)
        again = short[owner]
        elements, weights, owner = elements[again], weights[again], owner[again]
        limit = limit * 2
    return signature


def weighted_shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different shingles of each text, their counts, and the text each belongs to."""
    words, owner = word_hashes(texts)
    hashes, owner = shingles(words, owner, SHINGLE_WORDS, len(texts))
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    first = np.flatnonzero(np.r_[True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])]) if len(hashes) else np.empty(0, np.int64)
    return hashes[first], np.diff(np.r_[first, len(hashes)]).astype(np.float64), owner[first]


def signatures(documents: DataFrame) -> DataFrame:
    """``id, digest, bands, packed`` for every row: band keys, and eight bits of each coordinate."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in slices(frames):
            ranks = earliest_darts(*weighted_shingles(part["text"].tolist()), len(part))
            bits = mix(ranks.view(np.uint64) + np.arange(COORDINATES, dtype=np.uint64))
            keys = np.zeros((len(part), BANDS), np.uint64)
            for row in range(ROWS):
                keys = mix(keys ^ bits[:, row::ROWS])
            yield pd.DataFrame({"id": part["id"].to_numpy(), "digest": part["digest"].to_numpy(), "bands": list(keys.view(np.int64)),
                                "packed": [row.tobytes() for row in (bits >> np.uint64(56)).astype(np.uint8)]})

    return documents.mapInPandas(run, "id long, digest binary, bands array<long>, packed binary")


def _first_candidates(texts: DataFrame) -> DataFrame:
    """At most three pairs of a text ``a`` and a pivot ``b`` for each text that shares a band with others.

    Every band's group offers three pivots: the member in the largest groups
    overall (in a family of edited copies that is the copy closest to the
    common original), the smallest id, and one chosen by hash.  A text is
    compared with the best of each kind over all its bands.
    """
    keys = texts.select("id", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = keys.join(shared, "key").checkpoint()
    central = members.groupBy("id").agg(F.sum("n").alias("central"))
    pivots = members.join(central, "id").groupBy("key").agg(
        F.max(F.struct("central", "id")).alias("p0"), F.min("id").alias("p1"),
        F.max(F.struct(F.xxhash64("id", "key").alias("h"), "id")).alias("p2"))
    chosen = members.join(pivots, "key").groupBy("id").agg(F.array_distinct(F.array(
        F.max("p0")["id"], F.min("p1"), F.max("p2")["id"])).alias("pivots"))
    return chosen.select(F.col("id").alias("a"), F.explode("pivots").alias("b")).where("a != b")


def _contracted(links: DataFrame) -> DataFrame:
    """Fewer links that connect the same texts: each text keeps its link to its smallest pivot, and so do its other pivots.

    Many texts share their pivots, so a large family keeps about one link for each text.
    """
    nearest = links.withColumn("c", F.min("b").over(Window.partitionBy("a")))
    return nearest.select("a", F.col("c").alias("b")).union(nearest.select(F.col("b").alias("a"), F.col("c").alias("b"))).where(
        "a != b").distinct()


class _Forest:
    """Joins numbered members and keeps only the links that joined something."""

    def __init__(self, labels: np.ndarray):
        self.labels = np.unique(labels, return_inverse=True)[1]
        self.links: list[tuple[int, int]] = []

    def join(self, member: int, others: np.ndarray) -> None:
        labels, first = np.unique(self.labels[others], return_index=True)
        new = labels != self.labels[member]
        if new.any():
            self.links += [(member, other) for other in others[first[new]]]
            self.labels[np.isin(self.labels, labels)] = self.labels[member]

    def pairs(self, ids: np.ndarray) -> pd.DataFrame:
        ends = ids[np.array(self.links, np.int64).reshape(-1, 2)]
        return pd.DataFrame({"a": ends.min(axis=1), "b": ends.max(axis=1)})


def _in_block_pairs(members: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """One row for each pair of blocks of a ``key``, with ``columns`` of their members as arrays; needs ``blocks``."""
    placed = members.withColumn("block", F.pmod(F.xxhash64("id"), "blocks")).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    return placed.groupBy(key, F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second")).agg(
        F.collect_list(F.struct("block", *columns)).alias("m")).select("first", "m.block", *[f"m.{c}" for c in columns])


def _likely_families(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links that connect all members of different components whose signatures agree often enough.

    Members are taken by id, so that the groups of different bands link a text
    to the same few small ids.
    """
    for frame in frames:
        for first, *members in frame.itertuples(index=False):
            order = np.argsort(members[1])
            blocks, ids, components, packed = (m[order] for m in members)
            bits = np.frombuffer(b"".join(packed), np.uint8).reshape(-1, COORDINATES)
            forest = _Forest(ids)
            for left in np.flatnonzero(blocks == first):
                apart = np.flatnonzero((components != components[left]) & (forest.labels != forest.labels[left]))
                forest.join(left, apart[(bits[apart] == bits[left]).mean(axis=1) >= LEAST_AGREEMENT])
            yield forest.pairs(ids)


def _alike_in_families(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links that connect all texts of a family that are at least ``SIMILARITY`` alike."""
    for frame in frames:
        for first, blocks, ids, components, texts in frame.itertuples(index=False):
            hashes, counts, owner = weighted_shingles(list(texts))
            distinct, place = np.unique(hashes, return_inverse=True)
            total = np.bincount(owner, counts, len(ids))
            forest = _Forest(components)
            for left in np.flatnonzero(blocks == first):
                own = slice(*np.searchsorted(owner, [left, left + 1]))
                weights = np.zeros(len(distinct))
                weights[place[own]] = counts[own]
                common = np.bincount(owner, np.minimum(weights[place], counts), len(ids))
                forest.join(left, np.flatnonzero(common >= SIMILARITY * np.maximum(total + total[left] - common, 1e-9)))
            yield forest.pairs(ids)


def _remaining_links(texts: DataFrame, rows: DataFrame, joined: DataFrame) -> DataFrame:
    """Links ``a, b`` between the components of ``joined`` for all texts that share a band and are alike."""
    component = F.coalesce("component", "id").alias("component")
    members = texts.select("id", F.explode("bands").alias("key")).join(joined, "id", "left").select("id", "key", component)
    apart = members.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("component").alias("low"), F.max("component").alias("high")).where(
        "low < high").select("key", F.ceil(F.col("n") / BLOCK_MEMBERS).alias("blocks"))
    groups = _in_block_pairs(members.join(apart, "key").join(texts.select("id", "packed"), "id"), "key", ["id", "component", "packed"])
    likely = groups.mapInPandas(_likely_families, "a long, b long").distinct()
    families = connected_components(_contracted(likely.select(F.col("b").alias("a"), F.col("a").alias("b")))).withColumnRenamed("component", "family")
    bodies = (rows.select("id", "text").join(families, "id").dropDuplicates(["id"]).join(joined, "id", "left")
              .select("id", "family", component, "text").checkpoint())
    sizes = bodies.groupBy("family").agg(F.ceil((F.sum(F.length("text")) + 1) / BLOCK_CHARS).alias("blocks"))
    return _in_block_pairs(bodies.join(sizes, "family"), "family", ["id", "component", "text"]).mapInPandas(
        _alike_in_families, "a long, b long")


@F.pandas_udf(DoubleType())
def _agreement(left: pd.Series, right: pd.Series) -> pd.Series:
    a, b = (np.frombuffer(b"".join(s), np.uint8).reshape(-1, COORDINATES) for s in (left, right))
    return pd.Series((a == b).mean(axis=1))


def exact_similarity(left: list[str], right: list[str]) -> np.ndarray:
    """Weighted Jaccard similarity of the shingles of each pair of texts."""
    n = len(left)
    hashes, counts, owner = weighted_shingles([*left, *right])
    order = np.lexsort((hashes, owner % n))
    hashes, counts, pair = hashes[order], counts[order], owner[order] % n
    twin = np.flatnonzero((hashes[1:] == hashes[:-1]) & (pair[1:] == pair[:-1]))
    common = np.bincount(pair[twin], np.minimum(counts[twin], counts[twin + 1]), n)
    return common / np.maximum(np.bincount(pair, counts, n) - common, 1e-9)


@F.pandas_udf(DoubleType())
def _similarity(left: pd.Series, right: pd.Series) -> pd.Series:
    parts = [exact_similarity(p["text"].tolist(), p["other"].tolist())
             for p in slices([pd.DataFrame({"text": left, "other": right})])]
    return pd.Series(np.concatenate(parts) if parts else [])


def near_duplicate_classes(documents: DataFrame) -> DataFrame:
    """``doc_id, class_id`` for every row of ``doc_id, text``.

    Equal texts are one class; classes whose texts are at least ``SIMILARITY``
    alike are joined, also through others.  ``class_id`` is the smallest id in
    the class.  Null texts count as empty; rows without an id have no class.
    """
    checkpoint_dir(documents.sparkSession)
    text = F.coalesce("text", F.lit(""))
    rows = documents.where("doc_id is not null").select(F.col("doc_id").alias("id"), text.alias("text"), F.unhex(F.md5(text)).alias("digest"))
    texts = (signatures(rows).groupBy("digest").agg(F.min(F.struct("id", "bands", "packed")).alias("s"))
             .select("digest", "s.id", "s.bands", "s.packed").checkpoint())
    packed = texts.select("id", "packed").dropDuplicates(["id"])
    likely = (_first_candidates(texts).join(packed.select(F.col("id").alias("a"), F.col("packed").alias("pa")), "a")
              .join(packed.select(F.col("id").alias("b"), F.col("packed").alias("pb")), "b")
              .where(_agreement("pa", "pb") >= LEAST_AGREEMENT).select("a", "b").checkpoint())
    wanted = likely.select(F.col("a").alias("id")).union(likely.select("b")).distinct()
    bodies = rows.join(wanted, "id", "left_semi").select("id", "text").dropDuplicates(["id"]).checkpoint()
    links = (likely.join(bodies.select(F.col("id").alias("a"), F.col("text").alias("ta")), "a")
             .join(bodies.select(F.col("id").alias("b"), F.col("text").alias("tb")), "b")
             .where(_similarity("ta", "tb") >= SIMILARITY).select("a", "b"))
    links = _contracted(links).checkpoint()
    joined = connected_components(links)
    joined = connected_components(links.union(_remaining_links(texts, rows, joined)))
    classes = texts.select("digest", "id").join(joined, "id", "left").select(
        "digest", F.coalesce("component", "id").alias("class_id"))
    own = documents.select("doc_id", F.unhex(F.md5(text)).alias("digest"))
    return own.join(classes, "digest", "left").select("doc_id", F.when(F.col("doc_id").isNotNull(), F.col("class_id")).alias("class_id"))


def one_per_class(documents: DataFrame) -> DataFrame:
    """All columns of one document of each near-duplicate class, the one with the smallest id; rows without an id stay."""
    kept = near_duplicate_classes(documents).where("doc_id = class_id").select("doc_id").distinct()
    return documents.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).unionByName(documents.where("doc_id is null"))

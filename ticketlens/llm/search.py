"""Exact BM25 top-k search with block-max WAND pruning.

Documents are indexed in shards of bounded size.  A shard keeps, for each term,
its postings (document and term frequency) and the largest BM25 factor within
each block of ``BLOCK`` neighbouring documents.  For a query, the block maxima
of its terms add up to a bound for every block.  Blocks are scored in the order
of their bounds until the next bound cannot reach the current k-th score.  Many
queries visit a block together, as products of matrices over the common terms.

Queries go through in rounds of bounded size.  Term weights use document
frequencies of the whole collection, so shard results merge exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.llm.batches import slices, word_hashes
from ticketlens.session import checkpoint_dir

K1, B = 1.2, 0.75
TOP = 10
BLOCK = 64
#: A term is common in a shard if one in so many documents holds it; this bounds the table of factors by the number of postings.
COMMON = 16
#: Queries are scored together up to so many scores or weights.
BATCH_CELLS = 1 << 20
#: Characters of documents in one shard, and of queries answered in one round.
SHARD_CHARS = 1 << 22
ROUND_CHARS = 1 << 24


def _counted(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Terms, documents and frequencies sorted by term and document, and the length of each document in words."""
    terms, owner = word_hashes([t.lower() for t in texts])
    order = np.lexsort((owner, terms))
    terms, owner = terms[order], owner[order]
    first = np.flatnonzero(np.r_[True, (terms[1:] != terms[:-1]) | (owner[1:] != owner[:-1])]) if len(terms) else np.empty(0, np.int64)
    return terms[first], owner[first], np.diff(np.r_[first, len(terms)]), np.bincount(owner, minlength=len(texts))


def build_index(documents: DataFrame) -> DataFrame:
    """One row per shard of ``doc_id, text``: document ids and lengths, terms, and the postings of each term."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in slices(frames, chars=SHARD_CHARS):
            part = part.sort_values("doc_id")
            terms, docs, counts, lengths = _counted(part["text"].tolist())
            starts = np.flatnonzero(np.r_[True, terms[1:] != terms[:-1]]) if len(terms) else np.empty(0, np.int64)
            yield pd.DataFrame({
                "docs": [part["doc_id"].to_numpy(np.int64)], "lengths": [lengths.astype(np.int32)],
                "terms": [terms[starts].view(np.int64)], "starts": [starts.astype(np.int32)],
                "places": [docs.astype(np.int32)], "counts": [counts.astype(np.int32)]})

    return documents.where("doc_id is not null").mapInPandas(
        run, "docs array<long>, lengths array<int>, terms array<long>, starts array<int>, places array<int>, counts array<int>")


Best = dict[int, tuple[np.ndarray, np.ndarray]]


def _postings(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The numbers from each start up to its end, one run after the other."""
    length = ends - starts
    return np.repeat(starts - np.cumsum(length) + length, length) + np.arange(length.sum())


def search_shard(shard: pd.Series, queries: list[tuple[int, np.ndarray, np.ndarray]], mean_length: float, best: Best,
                 top: int = TOP) -> None:
    """Update ``best``, the ids and scores found so far for each ``(query, terms, weights)``, with one shard.

    The k-th score of earlier shards already rules out most blocks of this one.
    """
    docs, places, counts = shard["docs"], shard["places"], shard["counts"]
    if not len(places):
        return
    norm = K1 * (1 - B + B * shard["lengths"] / mean_length)
    factors = counts * (K1 + 1) / (counts + norm[places])
    terms, starts = shard["terms"].view(np.uint64), np.r_[shard["starts"], len(places)].astype(np.int64)
    blocks = -(-len(docs) // BLOCK)
    # Terms that many documents hold have a column of factors; of others only the postings are read.
    common = np.flatnonzero(np.diff(starts) * COMMON >= blocks * BLOCK)
    column = np.full(len(terms), -1)
    column[common] = np.arange(len(common))
    posting = _postings(starts[common], starts[common + 1])
    table = np.zeros((blocks * BLOCK, len(common)))
    table[places[posting], np.repeat(np.arange(len(common)), np.diff(starts)[common])] = factors[posting]
    table = table.reshape(blocks, BLOCK, len(common))
    largest = table.max(axis=1)
    size = max(1, BATCH_CELLS // max(blocks * BLOCK, len(common)))
    for first in range(0, len(queries), size):
        batch = queries[first : first + size]
        wanted, weights = (np.concatenate([q[i] for q in batch]) for i in (1, 2))
        owner = np.repeat(np.arange(len(batch)), [len(q[1]) for q in batch])
        at = np.minimum(np.searchsorted(terms, wanted), len(terms) - 1)
        known = terms[at] == wanted
        at, weights, owner = at[known], weights[known], owner[known]
        often = column[at] >= 0
        asked = np.zeros((len(batch), len(common)))
        asked[owner[often], column[at[often]]] = weights[often]
        at, weights, owner = at[~often], weights[~often], owner[~often]
        posting, length = _postings(starts[at], starts[at + 1]), starts[at + 1] - starts[at]
        rare = np.bincount(np.repeat(owner, length) * (blocks * BLOCK) + places[posting], np.repeat(weights, length) * factors[posting],
                           len(batch) * blocks * BLOCK).reshape(len(batch), blocks, BLOCK)
        _visit([q[0] for q in batch], docs, table, asked, rare, asked @ largest.T + rare.max(axis=2), best, top)


def _visit(names: list[int], docs: np.ndarray, table: np.ndarray, asked: np.ndarray, rare: np.ndarray, bound: np.ndarray, best: Best,
           top: int) -> None:
    """Score the blocks of a shard for some queries, each in the order of its bounds, while a block can reach the k-th score."""
    place = np.argsort(np.argsort(-bound, axis=1, kind="stable"), axis=1)
    none = np.empty(0, np.int64), np.empty(0)
    done, step = 0, 4
    while done < bound.shape[1]:
        least = np.array([scores[-1] if len(scores) == top else 0.0 for _, scores in (best.get(q, none) for q in names)])
        # Blocks that could only tie are visited too, as ties go to the smaller id; rounding must not hide one.
        able = (bound > 0) & (bound >= least[:, None] * (1 - 1e-9)) & (place >= done)
        chosen = able & (place < done + step)
        if not chosen.any():
            break
        hits = []
        for block in np.flatnonzero(chosen.any(axis=0)):
            rows = np.flatnonzero(chosen[:, block])
            scores = np.round(asked[rows] @ table[block].T + rare[rows, block], 9)
            row, doc = np.nonzero((scores > 0) & (scores >= least[rows, None]))
            hits.append((rows[row], doc + block * BLOCK, scores[row, doc]))
        owner, found, scores = (np.concatenate(x) for x in zip(*hits))
        order = np.argsort(owner, kind="stable")
        found, scores, limits = docs[found[order]], scores[order], np.searchsorted(owner[order], np.arange(len(names) + 1))
        for i in np.flatnonzero(np.diff(limits)):
            old = best.get(names[i], none)
            all_docs, all_scores = np.r_[old[0], found[limits[i] : limits[i + 1]]], np.r_[old[1], scores[limits[i] : limits[i + 1]]]
            keep = np.lexsort((all_docs, -all_scores))[:top]
            best[names[i]] = all_docs[keep], all_scores[keep]
        done, step = done + step, min(step * 2, 64)


def _query_rounds(queries: DataFrame) -> list[DataFrame]:
    """Queries cut into rounds of about ``ROUND_CHARS`` characters by a hash of their id."""
    size = queries.agg(F.sum(F.length("text"))).first()[0] or 0
    rounds = int(size // ROUND_CHARS) + 1
    return [queries.where(F.pmod(F.xxhash64("doc_id"), F.lit(rounds)) == r) for r in range(rounds)]


def _numbered_terms(rows: list) -> tuple[list[tuple[int, np.ndarray, np.ndarray]], np.ndarray]:
    terms, owner, counts, _ = _counted([r.text or "" for r in rows])
    order = np.argsort(owner, kind="stable")
    terms, counts = terms[order], counts[order]
    limits = np.searchsorted(owner[order], np.arange(len(rows) + 1))
    return [(r.doc_id, terms[a:b], counts[a:b]) for r, a, b in zip(rows, limits, limits[1:])], np.unique(terms)


def top_matches(documents: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """``query_id, rank, doc_id, score`` of the ``top`` best documents for each query.

    Both tables have ``doc_id, text``; the whole text of a query is searched,
    words counting as often as they occur.  Equal scores go to the smaller id.
    Null or empty queries have no matches.
    """
    spark = documents.sparkSession
    checkpoint_dir(spark)
    index = build_index(documents).checkpoint()
    totals = index.select(F.sum(F.size("docs")), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x))).first()
    found = None
    for part in _query_rounds(queries.where("doc_id is not null")):
        rows = part.collect()  # bounded by ROUND_CHARS
        asked, vocabulary = _numbered_terms(rows)
        shared = spark.sparkContext.broadcast(vocabulary)

        def frequencies(frames: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            total = np.zeros(len(shared.value), np.int64)
            for frame in frames:
                for terms, starts, places in zip(frame["terms"], frame["starts"], frame["places"]):
                    _, mine, theirs = np.intersect1d(shared.value, terms.view(np.uint64), assume_unique=True, return_indices=True)
                    total[mine] += np.diff(np.r_[starts, len(places)])[theirs]
            seen = np.flatnonzero(total)
            yield pd.DataFrame({"term": seen, "n": total[seen]})

        counted = index.select("terms", "starts", "places").mapInPandas(frequencies, "term long, n long")
        held = np.zeros(len(vocabulary))
        table = counted.groupBy("term").agg(F.sum("n").alias("n")).toPandas()  # one row per term of this round
        held[table["term"].to_numpy(np.int64)] = table["n"]
        idf = np.log(1 + (totals[0] - held + 0.5) / (held + 0.5))
        ready = spark.sparkContext.broadcast(
            [(q, terms, counts * idf[np.searchsorted(vocabulary, terms)]) for q, terms, counts in asked])
        mean_length = max((totals[1] or 0) / max(totals[0] or 0, 1), 1e-9)

        def run(frames: Iterator[pd.DataFrame], ready=ready, mean_length=mean_length) -> Iterator[pd.DataFrame]:
            best: Best = {}
            for frame in frames:
                for _, shard in frame.iterrows():
                    search_shard(shard, ready.value, mean_length, best, top)
            for query, (docs, scores) in best.items():
                yield pd.DataFrame({"query_id": query, "doc_id": docs, "score": scores})

        best = index.mapInPandas(run, "query_id long, doc_id long, score double")
        found = best if found is None else found.unionByName(best)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("query_id", "rank", "doc_id", "score")

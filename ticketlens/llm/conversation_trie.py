"""The trie of conversation prefixes: which beginnings are shared, and what computing them once would save.

Most prefixes belong to a single conversation.  A count-min sketch over all
prefix digests never counts too low, so an estimate of one proves that a
prefix, and everything after it, is unique: such tails become nodes where they
are.  Only prefixes that may be shared are shuffled for exact grouping.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.session import checkpoint_dir

#: Bytes of a digest that stands for a prefix.
DIGEST = 16
_ROOT = bytes(DIGEST)

#: Rows of the sketch, and the most one-byte cells in each (8 MB a row).  More
#: prefixes than that only mean that more unique ones are grouped exactly.
SKETCH_ROWS, MOST_CELLS = 3, 1 << 23
_BLOCK = 1 << 16

#: Conversation ids whose digest is prepared in one piece.
_ID_RUN = 4096


def _paths(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """From rows ordered by conversation and turn: each conversation's digests of all prefixes and sizes of all turns."""
    current, path, sizes = None, [], []
    for frame in frames:
        done = []
        for conv, turn, size in zip(frame["conv_id"], frame["digest"], frame["size"]):
            if conv != current:
                if current is not None:
                    done.append((current, b"".join(path), sizes))
                current, path, sizes = conv, [_ROOT], [0]
            if turn is not None:
                path.append(hashlib.blake2b(path[-1] + turn, digest_size=DIGEST).digest())
                sizes.append(int(size))
        yield pd.DataFrame(done, columns=["conv_id", "path", "sizes"])
    if current is not None:
        yield pd.DataFrame([(current, b"".join(path), sizes)], columns=["conv_id", "path", "sizes"])


def _cells(digests: np.ndarray, cells: int) -> list[np.ndarray]:
    """The cell of each digest (two 64-bit numbers) in every row of the sketch."""
    with np.errstate(over="ignore"):
        return [((digests[:, 0] + np.uint64(row) * digests[:, 1]) % np.uint64(cells)).astype(np.int64) + row * cells
                for row in range(SKETCH_ROWS)]


def _digests(paths) -> np.ndarray:
    return np.frombuffer(b"".join(paths), np.uint64).reshape(-1, 2)


def _sketch(paths: DataFrame, cells: int) -> np.ndarray:
    """Count-min sketch of all prefixes; a cell holds 0, 1 or 2 for more."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = np.zeros(SKETCH_ROWS * cells, np.uint8)
        for frame in frames:
            if len(frame):
                hit, times = np.unique(np.concatenate(_cells(_digests(frame["path"]), cells)), return_counts=True)
                table[hit] = np.minimum(table[hit] + times, 2)
        blocks = table.reshape(-1, _BLOCK)
        used = np.flatnonzero(blocks.any(axis=1))
        for block in used:
            yield pd.DataFrame({"block": [block], "cells": [blocks[block].tobytes()]})

    def merge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, total = None, None
        for frame in frames:
            for block, part in zip(frame["block"], frame["cells"]):
                part = np.frombuffer(part, np.uint8)
                if block == current:
                    total = np.minimum(total + part, 2)
                    continue
                if current is not None:
                    yield pd.DataFrame({"block": [current], "cells": [total.tobytes()]})
                current, total = block, part
        if current is not None:
            yield pd.DataFrame({"block": [current], "cells": [total.tobytes()]})

    schema = "block int, cells binary"
    parts = paths.select("path").mapInPandas(count, schema)
    merged = parts.repartition("block").sortWithinPartitions("block").mapInPandas(merge, schema)
    sketch = np.zeros((SKETCH_ROWS * cells // _BLOCK, _BLOCK), np.uint8)
    for row in merged.toLocalIterator():
        sketch[row.block] = np.frombuffer(row.cells, np.uint8)
    return sketch.reshape(-1)


def _screened(paths: DataFrame, sketch: np.ndarray) -> DataFrame:
    """One row for every prefix of every conversation, marked ``shared`` unless the sketch proves it unique.

    ``last``: the conversation ends here.  ``forks``: the first unique prefix
    comes next.  ``parent`` is set where the prefix before may be shared.
    """
    cells = len(sketch) // SKETCH_ROWS

    def screen(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if not len(frame):
                continue
            digests = _digests(frame["path"])
            lengths = frame["path"].str.len().to_numpy() // DIGEST
            first = np.repeat(np.cumsum(lengths) - lengths, lengths)
            place = np.arange(len(digests))
            unique = np.min([sketch[c] for c in _cells(digests, cells)], axis=0) < 2
            # A prefix of a unique prefix may be shared, an extension of one may not.
            depth_unique = np.where(unique, place, len(digests))
            start = np.minimum.reduceat(depth_unique, np.cumsum(lengths) - lengths)
            tail = place >= np.repeat(start, lengths)
            prefix = [d.tobytes() for d in digests]
            depth, last = place - first, np.r_[first[1:] != first[:-1], True]
            head = np.r_[False, ~tail[:-1]] & (depth > 0)
            yield pd.DataFrame({
                "conv_id": np.repeat(frame["conv_id"].to_numpy(), lengths), "depth": depth,
                "prefix": [None if t else p for t, p in zip(tail, prefix)],
                "parent": [prefix[i - 1] if h else None for i, h in enumerate(head)],
                "size": np.concatenate([np.asarray(s) for s in frame["sizes"]]),
                "last": last, "forks": ~tail & ~last & np.r_[tail[1:], False], "shared": ~tail})

    return paths.mapInPandas(screen, "conv_id long, depth long, prefix binary, parent binary, size long, last boolean, "
                                     "forks boolean, shared boolean")


def _ending_digests(shared: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ids of the conversations that end at each shared prefix.

    Runs of ids are joined first, then each prefix's runs pass through the hash
    in order, so no list of all ids is ever held.
    """

    def hashed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, None
        for frame in frames:
            done = []
            for prefix, ids in zip(frame["prefix"], frame["ids"]):
                if prefix == current:
                    state.update(b"," + ids.encode())
                    continue
                if current is not None:
                    done.append((current, state.hexdigest()))
                current, state = prefix, hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=["prefix", "ends_sha256"])
        if current is not None:
            yield pd.DataFrame({"prefix": [current], "ends_sha256": [state.hexdigest()]})

    runs = shared.where("last").groupBy("prefix", F.floor(F.col("conv_id") / _ID_RUN).alias("run")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return runs.repartition("prefix").sortWithinPartitions("prefix", "run").select("prefix", "ids").mapInPandas(
        hashed, "prefix binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct beginning of the conversations in ``turns`` (columns ``conv_id, turn, role, text``), the empty one included.

    A node is named by ``conv_id``, the smallest of its ``n_convs``
    conversations, and ``depth``, its number of turns.  ``parent_conv_id`` names
    the node one turn shorter.  ``n_children`` and ``n_leaves`` count the nodes
    one turn longer and the childless nodes below (a childless node counts
    itself).  ``saved_bytes`` is the text that need not be processed again if
    every node below, and the node itself, is processed once.  ``ends_sha256``
    identifies the conversations that end here.

    Turns are read by ``turn``, nulls first.  A null role or text counts as
    empty.  ``conversations`` (column ``conv_id``) may name further ones that
    have no turns.  Rows without ``conv_id`` are left out, further columns are
    ignored, and empty tables give no nodes.
    """
    checkpoint_dir(turns.sparkSession)
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn",
                        F.substring(F.unhex(F.sha2(said, 256)), 1, DIGEST).alias("digest"),
                        F.octet_length(text).cast("long").alias("size"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    ordered = rows.where("conv_id IS NOT NULL").repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("turn").asc_nulls_first(), F.col("digest").asc_nulls_first())
    paths = ordered.select("conv_id", "digest", "size").mapInPandas(_paths, "conv_id long, path binary, sizes array<long>").checkpoint()

    total = paths.agg(F.sum(F.octet_length("path") / DIGEST)).first()[0] or 0
    cells = min(max(1 << int(8 * total).bit_length(), _BLOCK), MOST_CELLS)
    prefixes = _screened(paths, _sketch(paths, cells))
    shared = prefixes.where("shared").drop("shared")

    # The smallest conversation of a node owns it.  It then owns all nodes further down its own path, too.
    owners = shared.groupBy("prefix").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"),
        ((F.count(F.lit(1)) - 1) * F.first("size")).alias("saved"), F.every("last").alias("childless")).checkpoint()
    owned = shared.join(owners.drop("prefix"), ["conv_id", "depth"], "left")
    # Sums over a subtree are sums over its conversations of what each owns there: a running sum along each path.
    upward = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    below = owned.withColumns({
        "saved": F.sum(F.coalesce("saved", F.lit(0))).over(upward),
        "leaf": F.max(F.coalesce("childless", F.lit(False)) | F.col("forks")).over(upward).cast("long"),
        "child": (F.col("forks") | F.coalesce(F.lag(F.col("saved").isNotNull()).over(upward), F.lit(False))).cast("long")})
    nodes = below.groupBy("prefix").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"),
        F.count(F.lit(1)).alias("n_convs"), F.sum("child").alias("n_children"), F.sum("leaf").alias("n_leaves"),
        F.sum("saved").alias("saved_bytes"))
    none = F.sha2(F.lit(""), 256)
    nodes = nodes.join(_ending_digests(shared), "prefix", "left").withColumn(
        "ends_sha256", F.coalesce("ends_sha256", none)).withColumn("parent_conv_id", F.lit(None).cast("long"))

    tails = prefixes.where("NOT shared").select(
        "conv_id", "depth", "parent", F.lit(1).cast("long").alias("n_convs"), (~F.col("last")).cast("long").alias("n_children"),
        F.lit(1).cast("long").alias("n_leaves"), F.lit(0).cast("long").alias("saved_bytes"),
        F.when(F.col("last"), F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(none).alias("ends_sha256"),
        F.when(F.col("parent").isNull() & (F.col("depth") > 0), F.col("conv_id")).alias("parent_conv_id"))
    every = nodes.drop("prefix").unionByName(tails)
    above = owners.select(F.col("prefix").alias("parent"), F.col("conv_id").alias("owner"))
    found = every.where("parent IS NOT NULL").join(above, "parent").withColumn("parent_conv_id", F.col("owner")).drop("owner")
    return every.where("parent IS NULL").unionByName(found).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256")

"""The lower part of the walk down a large tree.

Rows and the nodes below the one that they have reached are brought together by one shuffle, and each task
walks its rows down with array operations.  Nodes come first in a group, so rows are never gathered: a task
holds the nodes of one group and a batch.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: About as many rows and nodes are looked at together.
ROWS_AT_A_TIME = 1 << 16


def descend(rows: DataFrame, nodes: DataFrame, tops: Sequence[DataFrame], keep_cols: Sequence[str], keys: Column,
            paths: bool) -> DataFrame:
    """Walk ``rows`` on from the nodes that they have reached among ``nodes``, which lie below those of ``tops``.

    ``_key`` of a row is the hash of its node's path, or NULL if it has come to a leaf already; ``predicted`` and
    ``_path`` are those of the last node that it has passed.  ``keys`` are the hashes of all beginnings of
    a node's path, and ``tops`` hold the last of these as ``_c_key``, one table per depth.
    """
    below = nodes.withColumns({"_keys": keys, "_above": F.lit(0)})
    for depth, top in enumerate(tops):
        passed = F.col("_c_key").isNotNull().cast("int")
        below = below.join(F.broadcast(top.select("_c_key")), F.get("_keys", F.lit(depth)) == F.col("_c_key"), "left").withColumn(
            "_above", F.col("_above") + passed).drop("_c_key")

    label, kept = rows.schema["predicted"].dataType, F.struct("tree_id", *keep_cols)
    path = lambda column: [F.col(column).alias("path")] if paths else []
    # rows at leaves only pass through; keys of their own spread them over the tasks
    moving = rows.select(
        F.coalesce("_key", F.xxhash64(*keep_cols, "_vals")).alias("group"), F.lit(True).alias("row"), F.col("_key").alias("key"),
        "predicted", *path("_path"), kept.alias("kept"), F.when(F.col("_key").isNotNull(), F.col("_vals")).alias("vals"))
    fixed = below.select(
        F.get("_keys", F.col("_above")).alias("group"), F.lit(False).alias("row"), F.element_at("_keys", -1).alias("key"),
        F.col("_c_pred").alias("predicted"), *path("path"), F.get("_keys", F.size("_keys") - 2).alias("parent"),
        F.try_element_at("path", F.lit(-1)).alias("value"), F.col("_c_slot").alias("slot"))
    met = fixed.unionByName(moving, allowMissingColumns=True).repartition("group").sortWithinPartitions("group", "row")

    out = T.StructType([T.StructField("kept", met.schema["kept"].dataType), T.StructField("predicted", label), T.StructField("fell_back", T.BooleanType()),
                        *([T.StructField("node_path", T.ArrayType(T.StringType()))] if paths else [])])
    return met.mapInArrow(_walk_down, out).select(
        *(F.col(f"kept.`{c}`").alias(c) for c in (*keep_cols, "tree_id")), "predicted", *(["node_path"] if paths else []), "fell_back")


def _walk_down(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows among nodes and rows in order of ``group``, nodes first, with the node where each stops."""
    held, n, nodes = [], 0, None
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n >= ROWS_AT_A_TIME:
            nodes = yield from _stops(pa.Table.from_batches(held), nodes)
            held, n = [], 0
    if n:
        yield from _stops(pa.Table.from_batches(held), nodes)


def _stops(part: pa.Table, before: pa.Table | None) -> Iterator[pa.RecordBatch]:
    """The rows of ``part``; returns the nodes that rows after it may need."""
    row = part.column("row")
    rows, nodes = part.filter(row).combine_chunks(), part.filter(pc.invert(row))
    nodes = (nodes if before is None else pa.concat_tables([before, nodes])).combine_chunks()
    if rows.num_rows:
        at, fell_back = _find(rows, nodes)
        place = pa.array(np.where(at < 0, len(nodes) + np.arange(len(at)), at))
        found = [pa.chunked_array([*nodes.column(c).chunks, *rows.column(c).chunks]).take(place) for c in ("predicted", "path") if c in part.column_names]
        columns = [rows.column("kept"), found[0], pa.chunked_array([pa.array(fell_back)]), *found[1:]]
        yield from pa.table(columns, names=["kept", "predicted", "fell_back", "node_path"][:len(columns)]).combine_chunks().to_batches()
    return nodes.filter(pc.equal(nodes.column("group"), part.column("group")[-1]))


def _find(rows: pa.Table, nodes: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The place in ``nodes`` of the last node that each row finds, -1 if none, and whether it found no branch for its value."""
    going = rows.column("key").is_valid().to_numpy()
    if not len(nodes):
        return np.full(len(rows), -1), going
    key, parent, slot = (nodes.column(c).fill_null(fill).to_numpy() for c, fill in (("key", 0), ("parent", 0), ("slot", -1)))
    order = np.argsort(key)

    def place(wanted: np.ndarray) -> np.ndarray:
        return _places(key[order], order, wanted)

    known = pc.unique(nodes.column("value"))
    branch = place(parent) * len(known) + pc.index_in(nodes.column("value"), known).to_numpy()
    by_branch = np.argsort(branch)
    branches = branch[by_branch]
    vals = rows.column("vals").combine_chunks()
    codes = pc.index_in(vals.flatten(), known).fill_null(-1).to_numpy()
    length = vals.value_lengths().fill_null(0).to_numpy()
    start = np.cumsum(length) - length

    at = np.where(going, place(rows.column("key").fill_null(0).to_numpy()), -1)
    fell_back = going & (at < 0)
    active = np.flatnonzero(at >= 0)
    while len(active := active[slot[at[active]] >= 0]):
        code = codes[start[active] + slot[at[active]]]
        child = np.where(code < 0, -1, _places(branches, by_branch, at[active] * len(known) + code))
        fell_back[active[child < 0]] = True
        active, child = active[child >= 0], child[child >= 0]
        at[active] = child
    return at, fell_back


def _places(ordered: np.ndarray, order: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where ``wanted`` values are in an array that ``order`` sorts into ``ordered``; -1 for those that are not there."""
    i = np.minimum(np.searchsorted(ordered, wanted), len(ordered) - 1)
    return np.where(ordered[i] == wanted, order[i], -1)

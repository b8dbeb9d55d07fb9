"""Finishing trees below nodes that few rows reach.

The rows of such a node are brought together once, and a task grows everything below it.  Many nodes are grown
side by side, a level at a time, with array operations over all their rows.  The rule is that of
``gainwood.operators.tree``; what reaches a task at a time is bounded by the rows of one node and a batch.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gainwood.functions.expressions import SCORE_DIGITS
from gainwood.operators.codes import RowCodes

#: Nodes with at most this many different rows are finished in one task.
SUBTREE_ROWS = 1 << 18
#: Small nodes are grown side by side, about as many rows at a time.
ROWS_AT_A_TIME = 1 << 16


def grow_subtrees(rows: DataFrame, features: Mapping[int, Sequence[str]], max_depth: Mapping[int, int],
                  min_samples_leaf: Mapping[int, float], min_gain_ratio: Mapping[int, float],
                  codes: RowCodes | None = None) -> DataFrame:
    """The node table of all nodes that ``rows`` have reached and of those below them.

    ``rows`` hold ``tree_id``, ``path``, ``used`` (slots of the features on the path), ``leaf`` (the node may not
    split), ``vals`` (packed, if there are ``codes``), ``label`` and the weight ``w``.
    """
    trees = sorted(features)
    names = [list(features[t]) for t in trees]
    limits = [np.array([p[t] for t in trees], dtype=float) for p in (max_depth, min_samples_leaf, min_gain_ratio)]
    weight, label = rows.schema["w"].dataType, rows.schema["label"].dataType
    schema = T.StructType([
        T.StructField("tree_id", T.IntegerType()), T.StructField("path", T.ArrayType(T.StringType())),
        T.StructField("depth", T.IntegerType()), T.StructField("split_feature", T.StringType()),
        T.StructField("split_slot", T.IntegerType()), T.StructField("gain_ratio", T.DoubleType()),
        T.StructField("n_rows", weight), T.StructField("prediction", label),
        T.StructField("label_counts", T.MapType(label, weight))])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _whole_nodes(batches):
            yield from _grow(part, np.array(trees), names, *limits, codes)

    # a hash leaves out NULL elements, so their places are hashed as well
    node = F.xxhash64("tree_id", "path", F.transform("path", lambda v: v.isNull())).alias("node")
    dealt = rows.select(node, "tree_id", "used", "leaf", "vals", "label", "w").repartition("node").sortWithinPartitions("node")
    return dealt.mapInArrow(work, schema)


def _whole_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows in order of ``node``, in parts that end where a node ends."""
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n < ROWS_AT_A_TIME:
            continue
        table = pa.Table.from_batches(held)
        node = table.column("node").to_numpy()
        cut = int(np.searchsorted(node, node[-1]))
        if cut:
            yield table.slice(0, cut)
            held, n = table.slice(cut).to_batches(), table.num_rows - cut
    if n:
        yield pa.Table.from_batches(held)


def _numbered(vals: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Lists of values as a matrix of places in a list of all values, which places are filled, and that list."""
    flat = vals.flatten().dictionary_encode()
    values = pa.concat_arrays([flat.dictionary, pa.nulls(1, flat.dictionary.type)])  # NULL is the last
    length = vals.value_lengths().to_numpy()
    filled = np.arange(length.max()) < length[:, None]  # trees with fewer features leave columns empty
    codes = np.zeros(filled.shape, np.int64)
    codes[filled] = flat.indices.fill_null(len(values) - 1).to_numpy()
    return codes, filled, values


def _xlogx(n: np.ndarray) -> np.ndarray:
    return n * np.log(np.where(n > 0, n, 1.0))


def _grow(rows: pa.Table, trees: np.ndarray, names: list[list[str]], max_depth: np.ndarray, leaf_size: np.ndarray,
          least_ratio: np.ndarray, packed: RowCodes | None) -> Iterator[pa.RecordBatch]:
    """Node rows, a level at a time, of all nodes that ``rows`` belong to and of those below."""
    rows = rows.combine_chunks()
    column = {c: rows.column(c).combine_chunks() for c in rows.column_names}
    weight_type, weight = column["w"].type, column["w"].to_numpy().astype(float)
    classes = column["label"].dictionary_encode()
    order = pc.sort_indices(classes.dictionary)
    labels, n_labels = classes.dictionary.take(order), len(order)
    label = np.argsort(order.to_numpy())[classes.indices.to_numpy()]

    if packed:
        codes, filled, values = packed.numbers(column["vals"], np.array([len(n) for n in names])[np.searchsorted(trees, column["tree_id"].to_numpy())])
    else:
        codes, filled, values = _numbered(column["vals"])
    n_values = len(values)

    _, first, node = np.unique(column["node"].to_numpy(), return_index=True, return_inverse=True)
    tree = np.searchsorted(trees, column["tree_id"].to_numpy()[first])
    leaf = column["leaf"].to_numpy(zero_copy_only=False)[first]
    used = column["used"].take(pa.array(first))
    depth = used.value_lengths().to_numpy().astype(np.int64)
    owner, slots = np.repeat(np.arange(len(first)), depth), used.flatten().to_numpy()
    unused = filled[first]
    unused[owner, slots] = False
    path = np.zeros(unused.shape, np.int64)
    path[owner, np.arange(len(owner)) - np.repeat(np.cumsum(depth) - depth, depth)] = codes[first[owner], slots]

    while len(node):
        n = len(tree)
        total = np.bincount(node, weight, n)
        of, pair = pd.factorize(node * n_labels + label, sort=True)
        count = np.bincount(of, weight)
        holder = pair // n_labels
        entropy = np.maximum(np.log(total) - np.bincount(holder, _xlogx(count), n) / total, 0)
        size = np.round(count / total[holder], SCORE_DIGITS) if pa.types.is_floating(weight_type) else count
        largest = np.lexsort((pair, -size, holder))
        prediction = (pair % n_labels)[largest][np.searchsorted(holder, np.arange(n))]

        slot, ratio, cond, least, pure = np.full(n, -1), np.full(n, -1.0), np.full(n, -1.0), np.zeros(n), np.zeros(n, bool)
        splittable = unused & ~leaf[:, None]
        for k in range(codes.shape[1]):
            use = np.flatnonzero(splittable[node, k])
            if not len(use):
                continue
            found = _split_scores(node[use] * n_values + codes[use, k], label[use], weight[use], n_values, n_labels, total, entropy)
            better = splittable[:, k] & ((found[0] > ratio) | (found[0] == ratio) & (found[1] > cond))
            slot = np.where(better, k, slot)
            ratio, cond, least, pure = (np.where(better, new, old) for new, old in zip(found, (ratio, cond, least, pure), strict=True))
        last = pure | (unused.sum(axis=1) == 1)
        split = (slot >= 0) & (least >= leaf_size[tree]) & (ratio > least_ratio[tree]) & ((depth < max_depth[tree]) | last)

        steps = np.arange(path.shape[1]) < depth[:, None]
        feature = [names[t][s] if yes else None for t, s, yes in zip(tree.tolist(), slot.tolist(), split.tolist(), strict=True)]
        yield pa.RecordBatch.from_arrays([
            pa.array(trees[tree], pa.int32()),
            pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(depth)), pa.int32()), values.take(pa.array(path[steps]))),
            pa.array(depth, pa.int32()), pa.array(feature, pa.string()), pa.array(slot, pa.int32(), mask=~split),
            pa.array(ratio + 0.0, mask=~split), pa.array(total).cast(weight_type), labels.take(pa.array(prediction)),
            pa.MapArray.from_arrays(pa.array(np.searchsorted(holder, np.arange(n + 1)), pa.int32()), labels.take(pa.array(pair % n_labels)), pa.array(count).cast(weight_type)),
        ], ["tree_id", "path", "depth", "split_feature", "split_slot", "gain_ratio", "n_rows", "prediction", "label_counts"])

        go = split[node]
        node, codes, label, weight = node[go], codes[go], label[go], weight[go]
        node, child = pd.factorize(node * n_values + codes[np.arange(len(node)), slot[node]])
        parent, each = child // n_values, np.arange(len(child))
        unused, path = unused[parent], path[parent]
        unused[each, slot[parent]] = False
        path[each, depth[parent]] = child % n_values
        tree, leaf, depth = tree[parent], last[parent], depth[parent] + 1


def _split_scores(key: np.ndarray, label: np.ndarray, weight: np.ndarray, n_values: int, n_labels: int, total: np.ndarray,
                  entropy: np.ndarray) -> tuple[np.ndarray, ...]:
    """Gain ratio, conditional entropy, smallest branch and purity of every node's split on one feature."""
    n = len(total)
    of, branch = pd.factorize(key)
    holder, size = branch // n_values, np.bincount(of, weight)
    of, pair = pd.factorize(of * n_labels + label)
    inside = pair // n_labels
    mixed = np.bincount(inside, minlength=len(branch)) > 1
    pure, single = np.bincount(holder, mixed, n) == 0, np.bincount(holder, minlength=n) == 1
    sizes = np.bincount(holder, _xlogx(size), n)
    cond = np.where(pure, 0.0, np.maximum((sizes - np.bincount(holder[inside], _xlogx(np.bincount(of, weight)), n)) / total, 0))
    split_info = np.where(single, 0.0, np.maximum(np.log(total) - sizes / total, 0))
    gain = np.maximum(entropy - cond, 0)
    ratio = np.divide(gain, split_info, out=np.zeros(n), where=split_info > 0)
    least = np.full(n, np.inf)
    np.minimum.at(least, holder, size)
    return np.round(ratio, SCORE_DIGITS), np.round(cond, SCORE_DIGITS), least, pure

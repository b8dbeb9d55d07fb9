"""A manifest that proves which rows a dataset holds: hash trees over its rows, one per source.

Every row has a digest.  The digests of a source, in order, are hashed in runs of ``fanout`` until one
is left; the sources' digests are hashed likewise into the root of the dataset.  A row's proof holds the
digests that its own was hashed with on the way up, so the root can be computed again from the row alone.

A level is one aggregation: conditional aggregates spread the children of each run into ``fanout``
columns, one per slot.  All columns joined give the run's digest; all but a child's own are its siblings.
Only runs and their proofs are shuffled, one for every ``fanout`` rows at the most.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gainwood.session import cut_lineage

FANOUT = 16
_NO_PATH = "cast(array() as array<struct<left: string, right: string>>)"
_ROW_BITS = 33


def digest(*texts: Column) -> Column:
    """SHA-256 of the texts joined, as lowercase hex; a null adds nothing."""
    return F.sha2(F.concat_ws("", *texts), 256)


def row_digest(*fields: Column) -> Column:
    """Digest of a row that tells apart null, empty and shifted fields: byte count, colon and value of each, ``-`` for null."""
    text = [field.cast("string") for field in fields]
    return digest(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in text])


def lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``number``: their place in ``order`` from 0, without gathering them in one task."""
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("__id", F.monotonically_increasing_id())
    written = cut_lineage(sorted_rows, "manifest-rows").withColumn("__part", F.shiftright("__id", _ROW_BITS))
    # one row per written partition: the running total over them is short at any size
    before = written.groupBy("__part").count().selectExpr("__part", "coalesce(sum(count) OVER (ORDER BY __part ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0L) AS __before")
    in_part = F.col("__id").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return written.join(F.broadcast(before), "__part").withColumn("number", F.col("__before") + in_part).drop("__id", "__part", "__before")


def _grow(nodes: DataFrame, fanout: int) -> tuple[list[DataFrame], list[DataFrame]]:
    """Hash ``nodes`` (``tree``, ``place``, ``size`` of the tree, ``node`` with its ``digest``) level by level.

    Returns the runs of every level, with a column per slot, and the trees that end at every level.
    """
    children = [F.expr(f"max(CASE WHEN place % {fanout} = {k} THEN node END) AS child_{k}") for k in range(fanout)]
    whole = F.expr(f"sha2(concat_ws('', {', '.join(f'child_{k}.digest' for k in range(fanout))}), 256)")
    most = nodes.agg(F.max("size")).first()[0] or 0
    runs, tops = [], []
    while most:
        tops.append(nodes.where(F.col("size") == 1).select("tree", "place", "node"))
        if most == 1:
            break
        level = nodes.where(F.col("size") > 1).groupBy("tree", F.expr(f"place DIV {fanout} AS run"), "size").agg(*children)
        runs.append(cut_lineage(level, "manifest-level"))
        nodes = runs[-1].select("tree", F.col("run").alias("place"), F.ceil(F.col("size") / fanout).alias("size"), F.struct(whole.alias("digest")).alias("node"))
        most = -(-most // fanout)
    return runs, tops


def _children(runs: DataFrame, above: DataFrame, fanout: int) -> DataFrame:
    """The children of ``runs``, each with its siblings in front of the path that ``above`` has for its run."""
    digests = [f"child_{k}.digest" for k in range(fanout)]
    text = lambda digests: "concat_ws(" + ", ".join(["''", *digests]) + ")"
    spread = ", ".join(
        f"struct(run * {fanout} + {k} AS place, child_{k} AS node, struct({text(digests[:k])} AS left, {text(digests[k + 1:])} AS right) AS step)"
        for k in range(fanout))
    joined = runs.join(above.select("tree", F.col("place").alias("run"), "top", "path"), ["tree", "run"])
    return joined.selectExpr("tree", "top", "path", f"inline(array({spread}))").where(F.col("node").isNotNull()).select(
        "tree", "place", "node", "top", F.concat(F.array("step"), "path").alias("path"))


def _proved(runs: list[DataFrame], tops: list[DataFrame], ends: DataFrame, fanout: int) -> DataFrame:
    """Every first node with the ``top`` digest of its tree and its whole ``path``; ``ends`` has both for the tops."""
    found = None
    for level in range(len(tops) - 1, -1, -1):
        ended = tops[level].join(ends, "tree").select("tree", "place", "node", "top", "path")
        found = ended if found is None else ended.unionByName(_children(runs[level], found, fanout))
    return found


def manifest(rows: DataFrame, fanout: int = FANOUT) -> DataFrame:
    """Proof of every row of ``rows``: ``source``, ``row_id``, ``digest``; further columns are kept.

    Adds ``subroot`` (of the row's source), ``root`` (of all) and ``path``: from the bottom up, the digests
    ``left`` and ``right`` of it in its run, joined.  A run without further members has an empty step; a
    lone row or source has none.  Rows ascend by ``row_id`` in their source and sources by name, nulls
    first; rows that share an id stand in the order of their digests.  An empty table gives no rows.
    """
    kept = rows.columns
    ordered = _numbered(rows, "source", "row_id", "digest")
    sources = ordered.groupBy("source").agg(F.min("number").alias("tree"), F.count(F.lit(1)).alias("size"))
    sources = sources.withColumnRenamed("source", "__source")
    node = F.struct("digest", *[c for c in kept if c != "digest"]).alias("node")
    nodes = ordered.join(sources, F.col("source").eqNullSafe(F.col("__source"))).select("tree", (F.col("number") - F.col("tree")).alias("place"), "size", node)
    runs, tops = _grow(nodes, fanout)
    if not tops:
        return rows.select("*", F.lit("").alias("subroot"), F.lit("").alias("root"), F.expr(_NO_PATH).alias("path"))

    subroots = tops[0].select("tree", F.col("node")["digest"].alias("digest"))
    for top in tops[1:]:
        subroots = subroots.unionByName(top.select("tree", F.col("node")["digest"].alias("digest")))
    subroots = _numbered(subroots, "tree")
    n_sources = subroots.count()
    members = subroots.select(F.lit(0).cast("long").alias("tree"), F.col("number").alias("place"), F.lit(n_sources).cast("long").alias("size"), F.struct("digest", F.col("tree").alias("source_tree")).alias("node"))
    source_runs, source_tops = _grow(members, fanout)
    root = source_tops[-1].first()["node"]["digest"]
    end = source_tops[-1].select("tree", F.lit(root).alias("top"), F.expr(_NO_PATH).alias("path"))
    ends = cut_lineage(_proved(source_runs, source_tops, end, fanout).select(
        F.col("node")["source_tree"].alias("tree"), F.col("node")["digest"].alias("top"), "path"), "manifest-sources")
    proved = _proved(runs, tops, ends, fanout)
    return proved.select(*[F.col("node")[c].alias(c) for c in kept], F.col("top").alias("subroot"), F.lit(root).alias("root"), "path")


def proof_digest(path: Column) -> Column:
    """One digest of all siblings on a path, from the bottom up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a row's digest leads to along its path; another one than the dataset's if the row was changed."""
    return F.aggregate(path, leaf, lambda below, step: F.sha2(F.concat(step["left"], below, step["right"]), 256))

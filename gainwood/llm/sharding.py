"""Placing documents on shards by a weighted hash tree of regions, racks and shards.

A document descends the tree.  At each node every child draws a number from the document's id and the
child's own name, divided by the child's weight (the shards below it), and the smallest draw wins.
When a weight grows, only that child's draws shrink, so documents move into that subtree and nowhere
else; when one shrinks, documents only leave it.  All of it is plain column expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RACK_SHARDS = 4
REGION_RACKS = 2

#: region -> rack -> shards
Tree = dict[int, dict[int, list[int]]]


def shard_tree(n_shards: int, rack_shards: int = RACK_SHARDS, region_racks: int = REGION_RACKS) -> Tree:
    """Shards 0 to ``n_shards - 1`` in racks and regions filled one after the other.

    A shard beyond full regions opens a region of its own and so takes documents only into itself.
    """
    tree: Tree = {}
    for shard in range(n_shards):
        rack = shard // rack_shards
        tree.setdefault(rack // region_racks, {}).setdefault(rack, []).append(shard)
    return tree


def _winner(key: Column, level: str, weights: dict[int, int]) -> Column:
    """The child with the smallest exponential draw; each child's draw depends on its own name and weight."""
    if len(weights) == 1:
        return F.lit(next(iter(weights)))

    def draw(child: int) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(level), F.lit(child)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((-F.log(uniform) / F.lit(float(weights[child]))).alias("draw"), F.lit(child).alias("child"))

    return F.least(*map(draw, weights))["child"]


def _choose(by: Column, options: dict[int, Column]) -> Column:
    cases = [(k, v) for k, v in options.items()]
    return reduce(lambda case, kv: case.when(by == kv[0], kv[1]), cases[1:], F.when(by == cases[0][0], cases[0][1]))


def place(docs: DataFrame, key: str, tree: Tree, name: str = "shard") -> DataFrame:
    """Add the column ``name``: the shard that each row's ``key`` reaches in ``tree``."""
    weight = lambda racks: sum(map(len, racks.values()))
    region, rack = f"__{name}_region", f"__{name}_rack"
    out = docs.withColumn(region, _winner(F.col(key), "region", {r: weight(racks) for r, racks in tree.items()}))
    out = out.withColumn(rack, _choose(F.col(region), {r: _winner(F.col(key), "rack", {k: len(s) for k, s in racks.items()}) for r, racks in tree.items()}))
    shards = {k: _winner(F.col(key), "shard", dict.fromkeys(s, 1)) for racks in tree.values() for k, s in racks.items()}
    return out.withColumn(name, _choose(F.col(rack), shards)).drop(region, rack)


def shard_documents(docs: DataFrame, n_shards: int, slot_groups: int = 64) -> DataFrame:
    """Shard and slot of every document, and its shard were there one shard more.

    ``docs`` has ``doc_id`` and ``text``; other columns are left out.  ``size`` is the text's UTF-8 bytes
    plus 8, ``text_crc32`` the text's checksum; a null text counts as empty.  Slots number a shard's
    documents from 0 without gaps.  They are counted in ``slot_groups`` hash groups per shard and then
    shifted, so that no task holds a whole shard; raise it with the size of the corpus.

    Equal ids, null among them, share a shard; repeated rows get slots of their own.  An empty table
    gives no rows.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + F.lit(8)).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    rows = place(place(rows, "doc_id", shard_tree(n_shards)), "doc_id", shard_tree(n_shards + 1), "grown_shard")
    rows = rows.withColumn("slot_group", F.pmod(F.xxhash64("text_crc32", "doc_id"), F.lit(slot_groups)).cast("int"))
    sizes = rows.groupBy("shard", "slot_group").count()
    before = sizes.selectExpr("shard", "slot_group", "coalesce(sum(count) OVER (PARTITION BY shard ORDER BY slot_group ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0L) AS before")
    numbered = rows.selectExpr("*", "row_number() OVER (PARTITION BY shard, slot_group ORDER BY doc_id, text_crc32, size) - 1 AS place")
    # one row per shard and slot group: its size is known beforehand
    joined = numbered.join(F.broadcast(before), ["shard", "slot_group"])
    return joined.select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("place")).alias("slot"), "grown_shard")

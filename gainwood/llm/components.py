"""Connected components of a link table too large for one machine: union-find in rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gainwood.session import cut_lineage, remove_written


def _large_star(links: DataFrame) -> DataFrame:
    """Point every node's larger neighbours at its smallest neighbour (or itself)."""
    both = links.union(links.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
    return both.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Point every node and its smaller neighbours at the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    others = links.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return others.union(least.toDF("high", "low")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of the links (first two columns, 64-bit integers) but the roots.

    The root is the smallest node reachable.  Each round halves the depth of the trees or better, and
    writes its links to the shared checkpoint folder, so a lost executor costs no earlier round.  Minima
    are combined before they are shuffled and joins on busy nodes can be split, so a component may hold
    any share of the nodes.  Links with a null end, repeated links and links to oneself change nothing.
    """
    spark = links.sparkSession
    low, high = (F.col(f"`{c}`").cast("long") for c in links.columns[:2])
    now = cut_lineage(links.select(F.greatest(low, high).alias("high"), F.least(low, high).alias("low")).where(low != high).distinct(), "links")
    print_of = lambda table: table.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
    seen = print_of(now)
    while seen[0]:
        after = cut_lineage(_small_star(_large_star(now)), "links")
        new = print_of(after)
        remove_written(spark, now)
        now = after
        if new == seen:
            break
        seen = new
    return now.select(F.col("high").alias("node"), F.col("low").alias("root"))

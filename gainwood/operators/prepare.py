"""Preparing a labelled table: projection, exact quartile cuts, binning, splits.

Exact cuts follow the nearest-rank rule: with ``n`` non-NULL values sorted
ascending, the cut for ``p`` is the value at zero-based index ``floor(n * p)``.
So 1..8 gives (3, 5, 7) and 1..5 gives (2, 3, 4).

The cut search never sorts or shuffles a whole column.  A mergeable sketch first
brackets each wanted rank between two values.  One more pass then counts the
rows below each bracket and, value by value, the few inside it, and the exact
rank is looked up there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gainwood.functions.expressions import hash_split, quartile_bucket
from gainwood.session import cut_lineage

QUARTILES = (0.25, 0.5, 0.75)


def select_features(df: DataFrame, id_col: str, features: Sequence[str], label_col: str) -> DataFrame:
    """Project the id, the features in order and the label, exactly as stored."""
    return df.select(id_col, *features, label_col)


def labelled_rows(df: DataFrame, label_col: str) -> DataFrame:
    """Rows whose label is neither NULL nor the empty string; labels compare as stored."""
    return df.where(F.col(label_col).isNotNull() & (F.col(label_col) != F.lit("")))


def _long_values(df: DataFrame, columns: Sequence[str], group_cols: Sequence[str]) -> DataFrame:
    pairs = F.array(
        *[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in columns]
    )
    return df.select(*group_cols, F.inline(pairs)).where(F.col("value").isNotNull())


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probs: Sequence[float] = QUARTILES,
    group_cols: Sequence[str] = (),
    accuracy: int = 20_000,
) -> DataFrame:
    """Nearest-rank quantiles of several numeric columns, optionally per group.

    Returns one row per group, column and probability that has at least one
    non-NULL value: ``(*group_cols, feature, n, p, value)``; ``value`` is a double
    holding an actual value of the column.

    The sketch errs by at most ``1 / accuracy`` of a group's rows, so a bracket
    twice as wide on both sides holds the exact rank.  What is ranked exactly
    are the distinct values in it, at most a ``6 / accuracy`` part of the rows and
    the values at its ends; raise ``accuracy`` with the size of the largest group.
    """
    keys = [*group_cols, "feature"]
    long = _long_values(df, columns, group_cols)
    margin = 2 / accuracy
    edges = [min(max(p + side, 0.0), 1.0) for p in probs for side in (-margin, margin)]
    sketch = long.groupBy(*keys).agg(F.count("value").alias("n"), F.percentile_approx("value", edges, accuracy).alias("edges"))
    if group_cols:
        wanted = F.array(*[
            F.struct(F.lit(float(p)).alias("p"), F.col("edges")[2 * i].alias("lo"), F.col("edges")[2 * i + 1].alias("hi"))
            for i, p in enumerate(probs)
        ])
        # once written, their size is known, so that Spark sends a short table of brackets to the values and not the reverse
        brackets = cut_lineage(sketch.select(*[F.col(k).alias(f"_{k}") for k in keys], "n", F.inline(wanted)), "brackets")
        same_group = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
        bracketed = long.join(brackets, [*same_group, F.col("value") <= F.col("hi")])
    else:
        found = sketch.collect()  # one row per column
        cases = [
            F.struct(F.lit(r["feature"]).alias("feature"), F.col(r["feature"]).cast("double").alias("value"), F.lit(r["n"]).alias("n"),
                     F.lit(float(p)).alias("p"), F.lit(r["edges"][2 * i]).alias("lo"), F.lit(r["edges"][2 * i + 1]).alias("hi"))
            for r in found for i, p in enumerate(probs)
        ]
        if not cases:
            return long.select("feature", F.lit(0).cast("bigint").alias("n"), F.lit(0.0).alias("p"), "value")
        bracketed = df.select(F.inline(F.array(*cases))).where(F.col("value") <= F.col("hi"))
    # every value below a bracket counts as one cell, NULL, in front of the values inside
    cells = bracketed.groupBy(
        *keys, "n", "p", F.when(F.col("value") >= F.col("lo"), F.col("value")).alias("value")
    ).agg(F.count(F.lit(1)).alias("cnt"))
    w = Window.partitionBy(*keys, "n", "p").orderBy(F.asc_nulls_first("value")).rowsBetween(Window.unboundedPreceding, 0)
    rank = F.floor(F.col("n") * F.col("p"))
    ranked = cells.withColumn("upto", F.sum("cnt").over(w))
    at_rank = F.max(F.when((rank >= F.col("upto") - F.col("cnt")) & (rank < F.col("upto")), F.col("value")))
    missed = F.raise_error(F.lit("a quantile lies outside its bracket: raise accuracy")).cast("double")
    return ranked.groupBy(*keys, "n", "p").agg(at_rank.alias("value")).withColumn("value", F.coalesce("value", missed))


def quartile_cuts(
    df: DataFrame,
    columns: Sequence[str],
    group_cols: Sequence[str] = (),
    value_type: str | None = None,
    **kwargs,
) -> DataFrame:
    """Exact 25th, 50th and 75th percentile cuts, one row per (group, column)."""
    q = exact_quantiles(df, columns, QUARTILES, group_cols, **kwargs)
    keys = [*group_cols, "feature"]
    out = q.groupBy(*keys, F.col("n").cast("bigint").alias("n")).agg(
        *[F.max(F.when(F.col("p") == F.lit(p), F.col("value"))).alias(name)
          for p, name in zip(QUARTILES, ("q1", "q2", "q3"))]
    )
    if value_type:
        out = out.select(*keys, "n", *[F.col(c).cast(value_type).alias(c) for c in ("q1", "q2", "q3")])
    return out


def collect_cuts(cuts: DataFrame) -> dict[str, tuple]:
    """Bring per-column cuts to the driver; one row per binned column, so the size is bounded."""
    return {r["feature"]: (r["q1"], r["q2"], r["q3"]) for r in cuts.collect()}


def bucketize(df: DataFrame, cuts: dict[str, tuple]) -> DataFrame:
    """Replace each binned column by its bucket label '0'..'3' (NULL stays NULL).

    A column with no non-NULL values has no cuts and becomes all NULL.
    """
    replaced = {}
    for c, triple in cuts.items():
        replaced[c] = quartile_bucket(F.col(c), *triple)
    return df.withColumns(replaced)


def bucketize_all(df: DataFrame, columns: Sequence[str], cut_source: DataFrame | None = None) -> DataFrame:
    """Cut ``columns`` on ``cut_source`` (default: ``df`` itself) and bin them in ``df``."""
    source = df if cut_source is None else cut_source
    found = collect_cuts(quartile_cuts(source, columns))
    cuts = {c: found.get(c, (None, None, None)) for c in columns}
    return bucketize(df, cuts)


def with_split(df: DataFrame, id_col: str, seed: int = 1, train_percent: int = 80,
               out_col: str = "split") -> DataFrame:
    """Add a 'train'/'test' column from a seeded hash of the id."""
    return df.withColumn(out_col, hash_split(F.col(id_col), seed, train_percent))


def branch_rows(df: DataFrame, path: Sequence[tuple[str, object]]) -> DataFrame:
    """Rows where every (column, value) on the path matches exactly; NULL never equals a value."""
    cond: Column = F.lit(True)
    for column, value in path:
        cond = cond & (F.col(column).eqNullSafe(F.lit(value)))
    return df.where(cond)

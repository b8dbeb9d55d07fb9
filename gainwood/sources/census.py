"""The census survey tables: column roles and the labelled, binned, split view.

``respondents`` holds one row per survey form with the ``income`` label.
Labelled rows are those whose income is neither NULL nor empty; labels
compare exactly as stored, so '>50K', '>50K.' and ' >50K' are three labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gainwood.operators.prepare import bucketize, collect_cuts, labelled_rows, quartile_cuts, with_split
from gainwood.sources.tables import read_table, spread

ID = "person_id"
LABEL = "income"
POSITIVE = ">50K"
NEGATIVE = "<=50K"
# The eleven features of the census tree, in tie-breaking order.
FEATURES = [
    "age",
    "workclass",
    "fnlwgt",
    "education",
    "marital_status",
    "occupation",
    "relationship",
    "race",
    "sex",
    "hours_per_week",
    "native_country",
]
# Numeric features replaced by quartile buckets '0'..'3'.
BINNED = ["age", "fnlwgt", "hours_per_week"]
# The categorical features, unbinned.
CATEGORICAL = [f for f in FEATURES if f not in BINNED]


def respondents(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "respondents")


def tracts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "tracts")


def census_cuts(labelled: DataFrame) -> dict[str, tuple]:
    """Quartile cuts of the binned columns over the given rows (one row per column)."""
    found = collect_cuts(quartile_cuts(labelled, BINNED))
    return {c: found.get(c, (None, None, None)) for c in BINNED}


def prepared(df: DataFrame, id_col: str = ID, label_col: str = LABEL,
             cuts: dict[str, tuple] | None = None) -> tuple[DataFrame, dict[str, tuple]]:
    """Labelled rows, binned with cuts from all labelled rows, with a hash split column."""
    lab = spread(labelled_rows(df, label_col))
    cuts = census_cuts(lab) if cuts is None else cuts
    return with_split(bucketize(lab, cuts), id_col), cuts


def prepared_respondents(spark: SparkSession, base_dir: str) -> tuple[DataFrame, dict[str, tuple]]:
    return prepared(respondents(spark, base_dir))


def with_state(df: DataFrame, tracts_df: DataFrame) -> DataFrame:
    """Attach each row's state through ``tract_id``; NULL or unknown tracts give NULL.

    ``tracts`` holds one row per census tract.  Spark broadcasts it while its bytes
    stay under the session's threshold; beyond it, adaptive execution splits the hot tract.
    """
    states = tracts_df.select(F.col("tract_id").alias("_tract"), "state")
    return df.join(states, F.col("tract_id") == F.col("_tract"), "left").drop("_tract")

"""The original single-file census job, reproduced with its defects, to recover the figures it prints.

The job this library replaces read one comma-separated export and printed
split sizes and per-split metrics.  Its figures depend on three defects,
all kept here on purpose (the other jobs of this library fix them):

* Lines split at every comma, quotes ignored, and trailing empty fields
  vanish, so a line without a label takes the field before it as label.
* The age column is binned with cuts taken from the id column.
* Rows are matched to predictions by an id join, so an id on k rows of a
  split counts k * k times, and the training accuracy adds the test split's
  true negatives.

Input is the table of export lines, without the header lines.  A line can be
read if it has at least 15 fields of which the id, age, fnlwgt and hours are
64-bit integers, spaces around them aside.  All others are left out and
counted.  The 80/20 split draws by a seeded hash of a line's file and number, so
it is the same in every run and however the input is partitioned.

The confusion counts of the id join are computed without forming the
pairs: per (split, id), the join yields ``a_l * p_m`` pairs of actual label
``l`` and prediction ``m``, so summing products of per-id counts gives the
joined counts with one grouped aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gainwood.operators.metrics import id_join_confusion
from gainwood.operators.prepare import bucketize, collect_cuts, quartile_cuts
from gainwood.operators.tree import fit_trees, walk
from gainwood.session import cut_lineage
from gainwood.sources.census_csv import HEADER
from gainwood.sources.tables import read_table

POSITIVE = ">50K"
NEGATIVE = "<=50K"
# Field positions of the original job: the id, the three binned fields, and
# the eleven features in their tie-breaking order (name, position).
ID_FIELD = 0
FEATURE_FIELDS = [
    ("age", 1), ("workclass", 2), ("fnlwgt", 3), ("education", 4), ("marital_status", 6),
    ("occupation", 7), ("relationship", 8), ("race", 9), ("sex", 10), ("hours_per_week", 13),
    ("native_country", 14),
]
# Binned field -> the field its cuts are taken from (age takes the id's cuts).
CUT_SOURCE = {"age": "id", "fnlwgt": "fnlwgt", "hours_per_week": "hours_per_week"}
MIN_FIELDS = 15
SPLIT_SEED = 1
TRAIN_PERCENT = 80


def _integer(text: Column) -> Column:
    """64-bit integer value of a field, spaces around it aside; NULL where it is none."""
    return F.when(F.trim(text).rlike(r"\A[+-]?[0-9]+\z"), F.trim(text).try_cast("bigint"))


def read_like_legacy(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows the original parser reads, and the lines it could not read.

    Rows hold ``file_name``, ``line_no``, ``fields`` (array of strings),
    ``id`` (field 0 as text), the integer ``id_num``, ``age``, ``fnlwgt`` and
    ``hours_per_week``, and ``label`` (the last field).
    """
    text = F.coalesce(F.regexp_replace("line", r"\r\z", ""), F.lit(""))
    body = lines.select("file_name", "line_no", text.alias("text")).where(F.col("text") != HEADER)
    # a split at every comma that drops trailing empty fields
    fields = F.split(F.regexp_replace(F.col("text"), ",+$", ""), ",", -1)
    parsed = body.withColumn("fields", fields).select(
        "file_name",
        "line_no",
        "fields",
        F.try_element_at("fields", F.lit(ID_FIELD + 1)).alias("id"),
        _integer(F.try_element_at("fields", F.lit(ID_FIELD + 1))).alias("id_num"),
        *[_integer(F.try_element_at("fields", F.lit(pos + 1))).alias(name)
          for name, pos in FEATURE_FIELDS if name in CUT_SOURCE],
        F.try_element_at("fields", F.lit(-1)).alias("label"),
    )
    readable = (F.size("fields") >= MIN_FIELDS) & F.col("id_num").isNotNull() & F.col("age").isNotNull() \
        & F.col("fnlwgt").isNotNull() & F.col("hours_per_week").isNotNull()
    return parsed.where(readable), parsed.where(~readable)


def _ratio(num: Column, den: Column) -> Column:
    """Floating-point division as the original printed it: NaN for 0/0, infinity for x/0."""
    num, den = num.cast("double"), den.cast("double")
    return (
        F.when(den != 0, num / den)
        .when(num == 0, F.lit(float("nan")))
        .otherwise(F.lit(float("inf")) * F.signum(num))
    )


def legacy_train_evaluate(lines: DataFrame, max_depth: int = 7) -> DataFrame:
    """The original job's printed figures: one row for 'test' and one for 'train'.

    Columns: split, n_rows, n_positive, tp, fp, fn, tn, precision, recall, accuracy, f1 and n_unreadable_lines.
    """
    rows, unreadable = read_like_legacy(lines)
    rows = cut_lineage(rows, "legacy-rows")
    # cuts of the id, fnlwgt and hours fields over all rows, before the split
    cut_cols = rows.select(F.col("id_num").alias("id"), "fnlwgt", "hours_per_week")
    found = collect_cuts(quartile_cuts(cut_cols, ["id", "fnlwgt", "hours_per_week"]))
    cuts = {name: found.get(src, (None, None, None)) for name, src in CUT_SOURCE.items()}
    features = [name for name, _ in FEATURE_FIELDS]
    typed = rows.select(
        "file_name", "line_no", "id", "label",
        *[F.col(name).alias(name) if name in CUT_SOURCE else F.element_at("fields", pos + 1).alias(name)
          for name, pos in FEATURE_FIELDS],
    )
    binned = bucketize(typed, cuts)
    draw = F.pmod(F.xxhash64(F.lit(SPLIT_SEED), "file_name", "line_no"), F.lit(100))
    split_rows = cut_lineage(
        binned.withColumn("split", F.when(draw < TRAIN_PERCENT, F.lit("train")).otherwise(F.lit("test"))),
        "legacy-split",
    )
    train = split_rows.where(F.col("split") == "train")
    model = fit_trees(train, features, "label", max_depth=max_depth)
    scored = walk(model, split_rows.select("split", "id", "label", *features), ["split", "id", "label"], paths=False)

    joined = id_join_confusion(scored, ["split"], "id", "label", "predicted", POSITIVE, NEGATIVE)
    sizes = split_rows.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("label") == POSITIVE).alias("n_positive"),
    )
    splits = rows.sparkSession.createDataFrame([("test",), ("train",)], "split string")
    both = splits.join(sizes, "split", "left").join(joined, "split", "left").na.fill(
        0, ["n_rows", "n_positive", "tp", "fp", "fn", "tn"]
    )
    test_tn = F.max(F.when(F.col("split") == "test", F.col("tn"))).over(Window.partitionBy())
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    precision, recall = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    # the training accuracy adds the test split's true negatives, as the original did
    correct = F.when(F.col("split") == "train", tp + F.coalesce(test_tn, F.lit(0))).otherwise(tp + tn)
    n_bad = unreadable.count()
    return both.select(
        "split",
        "n_rows",
        "n_positive",
        "tp", "fp", "fn", "tn",
        precision.alias("precision"),
        recall.alias("recall"),
        _ratio(correct, tp + fp + fn + tn).alias("accuracy"),
        _ratio(F.lit(2.0) * precision * recall, precision + recall).alias("f1"),
        F.lit(n_bad).cast("bigint").alias("n_unreadable_lines"),
    )


def census_legacy_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The original job's figures over all export lines."""
    return legacy_train_evaluate(read_table(spark, base_dir, "census_lines"))

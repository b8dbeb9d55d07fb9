"""One current record per surveyed person, and jobs that learn from these records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gainwood.operators.boosting import boost, boosted_metrics
from gainwood.operators.tree import fit_trees, walk
from gainwood.session import output_dir, write_table
from gainwood.sources.census import CATEGORICAL, FEATURES, ID, LABEL, NEGATIVE, POSITIVE, prepared, respondents

RECORD_COLUMNS = [ID, "received_at", *FEATURES, LABEL]
BOOSTED_TREES = 9
BOOSTED_DEPTH = 3


def _clean_label(label: Column) -> Column:
    """The label without surrounding spaces and then without one final full stop."""
    text = F.trim(label)
    return F.when(text.endswith("."), F.substring(text, 1, F.length(text) - 1)).otherwise(text)


def current_records(forms: DataFrame, path: str) -> DataFrame:
    """Write the latest form of every person under ``path`` and return those with a valid label.

    The table has two parts: ``valid=true`` holds uniform records, ``valid=false`` persons whose latest form has no valid label,
    with the label as stored.  Forms that agree in person and time are copies, so any of them serves.
    """
    columns = [c for c in RECORD_COLUMNS if c != ID]
    latest = forms.groupBy(ID).agg(F.max_by(F.struct(*columns), "received_at").alias("form")).select(ID, "form.*")
    label = _clean_label(F.col(LABEL))
    valid = F.coalesce(label.isin(POSITIVE, NEGATIVE), F.lit(False))
    uniform = {c: F.lower(F.trim(F.col(c))) for c in CATEGORICAL}
    written = latest.withColumn("valid", valid).withColumns(uniform | {LABEL: F.when(valid, label).otherwise(F.col(LABEL))})
    written.select(*RECORD_COLUMNS, "valid").write.partitionBy("valid").parquet(path)
    return forms.sparkSession.read.schema(written.select(*RECORD_COLUMNS, "valid").schema).parquet(path).where("valid").drop("valid")


def current_person_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current record of every person with a valid two-class label, in uniform spelling."""
    return current_records(respondents(spark, base_dir), output_dir(spark, "person-records"))


def census_boosted_trees(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metrics of nine boosted census trees as they join the vote one by one; their nodes are written with each tree's say."""
    prep, _ = prepared(current_person_records(spark, base_dir))
    models, says, rows = boost(prep.select("split", *FEATURES, LABEL), FEATURES, LABEL, POSITIVE, BOOSTED_TREES, BOOSTED_DEPTH)
    nodes = models[0].nodes
    for model in models[1:]:
        nodes = nodes.unionByName(model.nodes)
    write_table(nodes.join(F.broadcast(says), "tree_id"), output_dir(spark, "boosted-trees"))  # one row per tree
    return boosted_metrics(rows, says, LABEL, POSITIVE, NEGATIVE).select(
        "n_trees", "split", "error", "say", "tp", "fp", "fn", "tn", "precision", "recall", "accuracy", "f1")


def fill_unknown(records: DataFrame, id_col: str, columns: list[str], features: list[str], max_depth: int = 7) -> DataFrame:
    """``id_col``, ``columns`` with every unknown answer predicted from the other ``features``, and ``n_filled``.

    An answer is unknown when it is NULL, empty or '?'.  Each column gets a tree grown on the rows that answer
    it; all trees share their passes and see the answers as they were.  A column that nobody answers stays as
    it is.  ``id_col`` is unique.
    """
    known = {c: ~F.coalesce(F.col(c), F.lit("")).isin("", "?") for c in columns}
    answered = records.agg(*[F.count_if(k).alias(c) for c, k in known.items()], F.count(F.lit(1)).alias("_all")).first()
    trees = {t: c for t, c in enumerate(columns) if 0 < answered[c] < answered["_all"]}
    if not trees:
        return records.select(id_col, *columns, F.lit(0).alias("n_filled"))
    others = {t: [f for f in features if f != c] for t, c in trees.items()}
    model = fit_trees(records, others, trees, max_depth, weights={t: F.when(known[c], F.lit(1).cast("bigint")) for t, c in trees.items()})
    gaps = F.array_compact(F.array(*[F.when(~known[c], F.lit(t)) for t, c in trees.items()]))
    asked = records.withColumn("_gaps", gaps).where(F.size("_gaps") > 0)
    filled = walk(model, asked, [id_col, "_gaps"], trees_of="_gaps", paths=False).groupBy(id_col).agg(
        *[F.max(F.when(F.col("tree_id") == t, F.col("predicted"))).alias(f"_{c}") for t, c in trees.items()], F.count(F.lit(1)).cast("int").alias("n_filled"))
    answers = [F.coalesce(f"_{c}", c).alias(c) if c in trees.values() else F.col(c) for c in columns]
    return records.join(filled, id_col, "left").select(id_col, *answers, F.coalesce("n_filled", F.lit(0)).alias("n_filled"))


def respondents_fill_unknown_answers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current person records with every unknown text answer filled in by a tree; the completed table is written."""
    prep, _ = prepared(current_person_records(spark, base_dir))
    return write_table(fill_unknown(prep, ID, CATEGORICAL, FEATURES), output_dir(spark, "completed-records"))

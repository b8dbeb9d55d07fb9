"""Jobs on the raw census export lines: load with quarantine, report, and train from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gainwood.operators.metrics import split_metrics
from gainwood.plans.census import fit_census_tree, scored_rows
from gainwood.session import output_dir
from gainwood.sources.census import NEGATIVE, POSITIVE, prepared
from gainwood.sources.census_csv import classify_lines, file_summary, load_census_lines, quarantine
from gainwood.sources.tables import read_table


def census_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "census_lines")


def census_csv_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse export lines into typed rows; bad lines go to a quarantine table."""
    rows, _ = load_census_lines(census_lines(spark, base_dir), output_dir(spark, "census-load"))
    return rows


def malformed_line_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line that cannot be loaded, with the reason and the first bad numeric field."""
    bad = quarantine(classify_lines(census_lines(spark, base_dir)))
    return bad.select("line_id", "file_name", "line_no", "reason", "bad_field")


def extract_file_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per export file: headers, empty lines, loaded lines and rejected lines."""
    return file_summary(classify_lines(census_lines(spark, base_dir)))


def census_csv_train_evaluate(spark: SparkSession, base_dir: str) -> DataFrame:
    """From raw lines to metrics: load (writing rows and quarantine), bin, split, fit, score."""
    rows, _ = load_census_lines(census_lines(spark, base_dir), output_dir(spark, "census-load"))
    # rows read back from the written table carry no timestamp; scoring keeps line_id instead
    prep, _ = prepared(rows.withColumn("received_at", F.lit(None).cast("timestamp")))
    model = fit_census_tree(prep)
    return split_metrics(scored_rows(model, prep), "split", "actual", "predicted", POSITIVE, NEGATIVE)

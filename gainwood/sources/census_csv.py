"""Parsing raw census export lines into typed rows, with a quarantine for bad lines.

Input is a table of text lines ``(line_id, file_name, line_no, line)``, one row
per line of the exported files, so any number of files is read in parallel
and every line keeps its origin.  Rules:

* A trailing carriage return is removed first.
* Lines equal to the header, wherever they occur, and empty lines are dropped.
* A line splits into fields at commas, except inside a field whose first
  character is a double quote: that field runs to the next double quote, and
  the two quotes are removed.
* A line is good when it has exactly 16 fields and the numeric fields (id,
  age, fnlwgt, education-num, capital-gain, capital-loss, hours-per-week) are,
  after trimming spaces, an optional minus and digits that fit the column
  type.  Text fields are kept exactly as written ('?', case and leading spaces
  included); an empty text field is the empty string, never NULL.

Everything is built-in string and array expressions, so parsing runs inside
whole-stage code generation with no Python in the row path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gainwood.sources.tables import spread

# The header line of an export file, and its fields in order.
HEADER = (
    "id,age,workclass,fnlwgt,education,education-num,marital-status,occupation,"
    "relationship,race,sex,capital-gain,capital-loss,hours-per-week,native-country,income"
)
HEADER_FIELDS = HEADER.split(",")
# Table column names for the header fields, in the same order.
COLUMN_NAMES = [
    "person_id",
    "age",
    "workclass",
    "fnlwgt",
    "education",
    "education_num",
    "marital_status",
    "occupation",
    "relationship",
    "race",
    "sex",
    "capital_gain",
    "capital_loss",
    "hours_per_week",
    "native_country",
    "income",
]
# Numeric header fields and the Spark type each must fit.
NUMERIC_TYPES = {
    "id": "bigint",
    "age": "int",
    "fnlwgt": "int",
    "education-num": "int",
    "capital-gain": "int",
    "capital-loss": "int",
    "hours-per-week": "int",
}
N_FIELDS = len(HEADER_FIELDS)
QUARANTINE_COLUMNS = ["line_id", "file_name", "line_no", "line", "reason", "bad_field"]

# A field after a comma: quoted up to the next quote (and on to the next
# comma), an unterminated quote to the end of the line, or plain text.  Patterns end
# in \z, because $ also matches before a last line break.
_FIELD = r',("[^"]*"[^,]*|"[^"]*\z|[^,]*)'


def _clean_line() -> Column:
    return F.regexp_replace(F.col("line"), r"\r\z", "")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line with its kind ('header', 'empty', 'good', 'bad'), fields and failure reason.

    Adds ``text`` (the line without a trailing CR), ``fields`` (array of
    strings), ``kind``, ``reason`` and ``bad_field``.
    """
    text = _clean_line()
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD), 1)
    fields = F.transform(raw, lambda f: F.regexp_replace(f, r'^"([^"]*)"?', "$1"))
    with_fields = lines.withColumn("text", text).withColumn("fields", fields)

    def number_ok(name: str) -> Column:
        v = F.trim(F.try_element_at("fields", F.lit(HEADER_FIELDS.index(name) + 1)))
        return v.rlike(r"^-?[0-9]+\z") & v.try_cast(NUMERIC_TYPES[name]).isNotNull()

    first_bad = F.lit(None).cast("string")
    for name in reversed(list(NUMERIC_TYPES)):
        first_bad = F.when(~number_ok(name), F.lit(name)).otherwise(first_bad)
    count_ok = F.size("fields") == N_FIELDS
    kind = (
        F.when(F.col("text") == F.lit(HEADER), F.lit("header"))
        .when(F.col("text") == F.lit(""), F.lit("empty"))
        .when(~count_ok, F.lit("bad"))
        .when(first_bad.isNotNull(), F.lit("bad"))
        .otherwise(F.lit("good"))
    )
    reason = (
        F.when(F.col("kind") != "bad", F.lit(None).cast("string"))
        .when(~count_ok, F.lit("field_count"))
        .otherwise(F.lit("bad_number"))
    )
    bad_field = F.when(F.col("reason") == "bad_number", first_bad)
    return with_fields.withColumn("kind", kind).withColumn("reason", reason).withColumn("bad_field", bad_field)


def typed_rows(classified: DataFrame) -> DataFrame:
    """Good lines as typed census rows: ``line_id`` then the 16 fields under table names."""
    return classified.where(F.col("kind") == "good").select("line_id", *_typed_columns())


def _typed_columns() -> list[Column]:
    """The 16 fields under table names; a number is NULL where it is none."""
    cols = []
    for i, (field, name) in enumerate(zip(HEADER_FIELDS, COLUMN_NAMES)):
        v = F.try_element_at("fields", F.lit(i + 1))
        cols.append((F.trim(v).try_cast(NUMERIC_TYPES[field]) if field in NUMERIC_TYPES else v).alias(name))
    return cols


def quarantine(classified: DataFrame) -> DataFrame:
    """Lines that are neither header, empty nor good, with the reason they fail."""
    return classified.where(F.col("kind") == "bad").select(*QUARANTINE_COLUMNS)


def file_summary(classified: DataFrame) -> DataFrame:
    """Per export file: all lines, headers, empty, loaded and rejected lines, header first.

    Counts are combined map-side, so one very large file never gathers its
    lines in one task.
    """
    kind = F.col("kind")
    return classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(kind == "header").alias("n_header"),
        F.count_if(kind == "empty").alias("n_empty"),
        F.count_if(kind == "good").alias("n_good"),
        F.count_if(kind == "bad").alias("n_bad"),
        F.coalesce(F.max((F.col("line_no") == 1) & (kind == "header")), F.lit(False)).alias("has_header_first"),
    )


def load_census_lines(lines: DataFrame, out_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Typed rows and quarantined lines; with ``out_dir``, both are written as one Parquet table.

    The table has a partition for each kind, so every line is parsed once and nothing is cached.
    Returns ``(rows, bad_lines)``, read back from ``out_dir`` when given.  Lines are spread over the
    cluster first when the scan yields few tasks.
    """
    classified = classify_lines(spread(lines))
    if out_dir is None:
        return typed_rows(classified), quarantine(classified)
    good = F.col("kind") == "good"
    origin = [F.when(~good, F.col(c)).alias(c) for c in QUARANTINE_COLUMNS[1:]]
    fields = [F.when(good, c).alias(name) for name, c in zip(COLUMN_NAMES, _typed_columns())]
    loaded = classified.where(F.col("kind").isin("good", "bad")).select("line_id", *origin, *fields, "kind")
    loaded.write.mode("overwrite").partitionBy("kind").parquet(out_dir)
    written = lines.sparkSession.read.schema(loaded.schema).parquet(out_dir)
    return written.where(good).select("line_id", *COLUMN_NAMES), written.where(~good).select(*QUARANTINE_COLUMNS)

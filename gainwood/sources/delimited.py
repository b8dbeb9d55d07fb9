"""Reading comma-delimited files with a header as text columns.

Every column is read as a string, without type inference; an empty field is
the empty string rather than NULL, spaces and '?' are kept, quoted fields may
hold commas, and lines equal to the header anywhere in the files (as
concatenated exports repeat it) are removed.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Column that holds the whole line where its fields are not as many as the header's.
IRREGULAR = "irregular_line"


def drop_header_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Remove every row whose ``columns`` (by default all) equal their own names."""
    is_header = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.lit(c)) for c in columns or df.columns])
    return df.where(~is_header)


def read_delimited(spark: SparkSession, path: str) -> DataFrame:
    """Text columns from delimited files with a header line, and ``irregular_line``.

    A line ends at a line feed alone; one carriage return before it is dropped, any other
    stays in its field.  A line with more or fewer fields than the header is kept whole in
    ``irregular_line`` besides, so no field is lost; elsewhere that column is NULL.
    """
    reader = spark.read.options(
        lineSep="\n",
        quote='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        mode="PERMISSIVE",
        columnNameOfCorruptRecord=IRREGULAR,
    )
    names = [c.removesuffix("\r") for c in reader.option("header", True).csv(path).columns]
    schema = ", ".join(f"`{c}` string" for c in [*names, IRREGULAR])
    raw = reader.option("header", False).schema(schema).csv(path).fillna("", names)
    rows = raw.withColumn(names[-1], F.regexp_replace(names[-1], r"\r\z", ""))
    return drop_header_rows(rows, names)

"""Scalar column expressions.

All of them compile to JVM expressions inside whole-stage codegen; none is a
Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Digits kept when scores are compared or reported: sums of doubles taken in a
# different order must not flip a tie between two features.
SCORE_DIGITS = 12


def xlogx(n: Column) -> Column:
    """``n * ln(n)`` for a count, 0 for a zero count."""
    return F.when(n > 0, n * F.log(n)).otherwise(F.lit(0.0))


def clean_score(x: Column) -> Column:
    """Round a score to ``SCORE_DIGITS`` places and turn -0.0 into 0.0."""
    return F.round(x, SCORE_DIGITS) + F.lit(0.0)


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, NULL when ``den`` is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def hash_number(id_col: Column, seed: object = 1) -> Column:
    """The first 8 hex digits of md5('<seed>:<id>') as an unsigned number, independent of partitioning."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), id_col.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def hash_percent(id_col: Column, seed: int = 1) -> Column:
    """A number from 0 to 99 for each id, by which rows are dealt to splits and folds."""
    return hash_number(id_col, seed) % 100


def hash_split(id_col: Column, seed: int = 1, train_percent: int = 80) -> Column:
    """'train' where the id's ``hash_percent`` is below ``train_percent``, else 'test'."""
    return F.when(hash_percent(id_col, seed) < train_percent, F.lit("train")).otherwise(F.lit("test"))


def quartile_bucket(x: Column, q1, q2, q3) -> Column:
    """Bucket label '0'..'3' with strict comparisons, so a value equal to a cut goes up.

    NULL stays NULL; equal cuts simply leave a bucket empty.
    """
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(x < F.lit(q1), F.lit("0"))
        .when(x < F.lit(q2), F.lit("1"))
        .when(x < F.lit(q3), F.lit("2"))
        .otherwise(F.lit("3"))
    )


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def monday_of(d: Column) -> Column:
    """The Monday that starts the ISO week holding date ``d``."""
    return F.date_sub(d, (F.dayofweek(d) + F.lit(5)) % F.lit(7))

"""Column expressions shared by the operators; all built-in Spark functions."""

from gainwood.functions.expressions import (
    clean_score,
    hash_split,
    monday_of,
    quartile_bucket,
    safe_ratio,
    utc_date,
    xlogx,
)

__all__ = [
    "clean_score",
    "hash_split",
    "monday_of",
    "quartile_bucket",
    "safe_ratio",
    "utc_date",
    "xlogx",
]

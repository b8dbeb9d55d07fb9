"""Rows of feature values as numbers.

Most of what growing a tree shuffles is the text of its rows.  Where all features have few different values,
these are numbered and a row's numbers share 64-bit integers, which are much smaller and faster to compare.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Features with more values stay text, and with them the rows of their table.
MOST_VALUES = 1 << 9
_BITS = 62


@dataclass(frozen=True)
class RowCodes:
    """The values of every feature but NULL.  NULL is number 0; the others count on from feature to feature.

    A row is an array of integers that hold the numbers of its values one after another, the same bits for each.
    """

    values: dict[str, list[str]]

    @property
    def bits(self) -> int:
        return max(sum(map(len, self.values.values())).bit_length(), 1)

    def numbered(self, df: DataFrame) -> DataFrame:
        """``df`` with the number of every feature's value."""
        start, out = 0, {}
        for f, values in self.values.items():
            place = F.array_position(F.array(*map(F.lit, values)), F.col(f).cast("string")) if values else F.lit(None)
            out[f"_number_{f}"] = F.coalesce(place.cast("bigint") + start, F.lit(0).cast("bigint"))
            start += len(values)
        return df.withColumns(out)

    def pack(self, features: Sequence[str]) -> Column:
        """A row of ``numbered`` as integers that hold the values of ``features`` in their order."""
        each = _BITS // self.bits
        words = [functools.reduce(Column.bitwiseOR, [F.shiftleft(F.col(f"_number_{f}"), k * self.bits) for k, f in enumerate(features[i:i + each])])
                 for i in range(0, len(features), each)]
        return F.array(*words)

    def unpack(self, row: Column, n_features: int) -> Column:
        """The values in the integers ``row``, NULL where the row has fewer than ``n_features``."""
        every, each = F.array(F.lit(None).cast("string"), *[F.lit(v) for values in self.values.values() for v in values]), _BITS // self.bits
        number = lambda k: F.shiftright(F.get(row, F.lit(k // each)), k % each * self.bits).bitwiseAND(F.lit((1 << self.bits) - 1))
        return F.array(*[F.get(every, number(k).cast("int")) for k in range(n_features)])

    def numbers(self, rows: pa.Array, n_features: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Rows of ``n_features`` values each as a matrix of places in a list of all values, which places are filled, and that list."""
        each, length = _BITS // self.bits, rows.value_lengths().to_numpy()
        words = np.zeros((len(rows), length.max()), np.int64)
        words[np.arange(length.max()) < length[:, None]] = rows.flatten().to_numpy()
        slots = np.arange(n_features.max())
        numbers = (words[:, slots // each] >> (slots % each * self.bits)) & ((1 << self.bits) - 1)
        return numbers, slots < n_features[:, None], pa.array([None, *[v for values in self.values.values() for v in values]], pa.string())


def row_codes(df: DataFrame, features: Sequence[str]) -> RowCodes | None:
    """Numbers for the values of ``features`` in ``df``, frequent ones first; None if there are too many values."""
    cells = df.select(F.posexplode(F.array(*[F.col(f).cast("string") for f in features])).alias("slot", "value")).where(
        F.col("value").isNotNull()).groupBy("slot", "value").count()
    most = len(features) * MOST_VALUES
    found = cells.limit(most + 1).collect()  # never more than that, however many there are
    values: dict[str, list[str]] = {f: [] for f in features}
    for row in sorted(found, key=lambda r: (-r["count"], r["value"])):
        values[features[row["slot"]]].append(row["value"])
    return None if max(map(len, values.values())) > MOST_VALUES or len(found) > most else RowCodes(values)

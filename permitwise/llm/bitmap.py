"""A bitmap of fixed size over the leading bits of 64-bit hashes.

It lets a scan drop rows that a later exact join would drop, whatever the
table's size; a fuller bitmap only lets more rows through.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAGE = 1 << 14


def filled_cells(hashes: DataFrame, column: str, bits: int) -> DataFrame:
    """Words of 64 bits that aren't all zero, by their place."""
    bit = F.shiftrightunsigned(column, 64 - bits)
    one = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(`{column}`, {64 - bits}) & 63 as int))")
    return hashes.groupBy(F.shiftright(bit, 6).alias("cell")).agg(F.bit_or(one).alias("mask"))


def hash_bitmap(hashes: DataFrame, column: str, bits: int = 24) -> np.ndarray:
    """Which leading ``bits`` of a long column occur; 2**(bits - 6) rows at most reach the driver."""
    filled = filled_cells(hashes, column, bits).toPandas()
    out = np.zeros(1 << (bits - 6), np.int64)
    out[filled["cell"].to_numpy(np.int64)] = filled["mask"].to_numpy(np.int64)
    return out.view(np.uint64)


def large_hash_bitmap(hashes: DataFrame, column: str, bits: int) -> np.ndarray:
    """As ``hash_bitmap``, for more bits: pages of 128 KB are put together in tasks, so few rows reach the driver."""

    def page(cells: pa.Table) -> pa.Table:
        at, mask = (cells.column(c).to_numpy() for c in ("cell", "mask"))
        out = np.zeros(PAGE, np.int64)
        out[at % PAGE] = mask
        return pa.table({"page": [int(at[0]) // PAGE], "data": [out.tobytes()]})

    pages = filled_cells(hashes, column, bits).groupBy(F.expr(f"cell div {PAGE}").alias("page")).applyInArrow(page, "page long, data binary")
    out = np.zeros(1 << (bits - 6), np.uint64)
    for row in pages.toLocalIterator():
        out[row.page * PAGE : (row.page + 1) * PAGE] = np.frombuffer(row.data, np.uint64)
    return out


def in_bitmap(hashes: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    """For each unsigned hash whether its leading bits are set."""
    at = hashes >> np.uint64(64 - (len(bitmap).bit_length() + 5))
    return (bitmap[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)

"""Exact ranks of many rows by a distributed radix sort.

The sort takes the least significant digit of the last key first. Each pass is a stable
counting sort: rows are counted per digit and block of places, prefix sums over the counts
give where each block's rows of each digit start, and a row's destination is that start
plus its place among them. A block has a fixed number of places, so no task gets more than
a block at once, whatever the keys look like.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rateline.session import materialize

DIGIT_BITS = 12
BLOCK_BITS = 20


def with_ranks(rows: DataFrame, keys: Sequence[tuple[str, bool]]) -> DataFrame:
    """Add ``rank`` (1, 2, ...) by the keys, given as (long column, whether descending), none of them null.

    Rows that are equal in all keys get different ranks in no particular order. Only the
    digits in which the keys can differ cost a pass. Every pass is written to the shared
    checkpoint folder, so a lost executor repeats part of one pass at most.
    """
    ends = rows.agg(*(f(k) for k, _ in keys for f in (F.min, F.max))).first()
    if ends[0] is None:
        return rows.withColumn("rank", F.lit(None).cast("long"))
    digits = []
    for i, (key, descending) in reversed(list(enumerate(keys))):
        low, high = ends[2 * i], ends[2 * i + 1]
        near = high - low < 2**63
        value = F.col(key) - F.lit(low) if near else F.col(key).bitwiseXOR(F.lit(-2**63))
        for shift in range(0, (high - low).bit_length() if near else 64, DIGIT_BITS):
            digit = F.shiftrightunsigned(value, shift).bitwiseAND(2**DIGIT_BITS - 1)
            digits.append(2**DIGIT_BITS - 1 - digit if descending else digit)
    # The first places only have to differ. They are written, so that reading them again gives the same.
    placed = materialize(rows.withColumn("_place", F.monotonically_increasing_id()), "radix-rows")
    for digit in digits or [F.lit(0)]:
        placed = materialize(_counting_pass(placed, digit), "radix-pass")
    return placed.withColumn("rank", F.col("_place") + 1).drop("_place")


def _counting_pass(rows: DataFrame, digit: Column) -> DataFrame:
    """Move every row to its place in the order of the digit, and within a digit of the present places."""
    columns = [c for c in rows.columns if c != "_place"]
    rows = rows.withColumns({"_digit": digit.cast("int"), "_block": F.shiftright("_place", BLOCK_BITS)})
    counts = rows.groupBy("_digit", "_block").agg(F.count("*").alias("_n"))
    totals = counts.groupBy("_digit").agg(F.sum("_n").alias("_n"))
    starts = totals.select("_digit", _sum_before(Window.orderBy("_digit")).alias("_start"))  # at most 4096 rows
    inside = _sum_before(Window.partitionBy("_digit").orderBy("_block"))
    offsets = counts.select("_digit", "_block", inside.alias("_inside")).join(starts, "_digit").select(
        "_digit", "_block", (F.col("_start") + F.col("_inside")).alias("_offset"))
    nth = F.row_number().over(Window.partitionBy("_digit", "_block").orderBy("_place"))
    return rows.withColumn("_nth", nth).join(offsets, ["_digit", "_block"]).select(
        *columns, (F.col("_offset") + F.col("_nth") - 1).alias("_place"))


def _sum_before(window) -> Column:
    """Sum of ``_n`` over the earlier rows of the window."""
    return F.coalesce(F.sum("_n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

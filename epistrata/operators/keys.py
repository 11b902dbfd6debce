"""Aggregation and join helpers for skewed and nullable keys (country-level rows have a null province)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Matches the number of bits in a bigint. Adaptive query execution splits any partition that is still too large.
NUM_SALT_BUCKETS = 64
MAX_IN_LIST_SIZE = 500
MAX_BROADCAST_BYTES = 8 * 2**20


def latest(
    rows: DataFrame, key: Sequence[str], order_by: str | Column, *aggregates: Column
) -> DataFrame:
    """Return the latest row per key according to ``order_by``, which must be unique, plus any extra aggregates.

    Uses an aggregation instead of a ranking window: partial aggregation before the shuffle means a skewed key
    costs no more than any other, and unused columns are pruned from the scan.
    """
    values = [
        F.max_by(column, order_by).alias(column)
        for column in rows.columns
        if column not in key
    ]
    return rows.groupBy(*key).agg(*values, *aggregates)


def latest_full_rows(
    rows: DataFrame, key: Sequence[str], order_by: str | Column, *aggregates: Column
) -> DataFrame:
    """Return the same result as ``latest``, but faster when all columns are used and some are strings."""
    values = F.struct(*(column for column in rows.columns if column not in key))
    deduplicated = rows.groupBy(*key).agg(
        F.max_by(values, order_by).alias("latest"), *aggregates
    )
    return deduplicated.select(
        *(
            "latest.*" if column == "latest" else column
            for column in deduplicated.columns
        )
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti equi-join without duplicating the join key columns."""
    right_names = {column: f"_right_{column}" for column in key}
    conditions = [
        F.col(column).eqNullSafe(F.col(right_name))
        for column, right_name in right_names.items()
    ]
    return left.join(right.withColumnsRenamed(right_names), conditions, how).drop(
        *right_names.values()
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the estimated size of ``rows`` is small enough; otherwise joins shuffle as usual.

    The check triggers no job. Spark's estimate for a result derived from a large table is also large, so
    materialize such results first.
    """
    return (
        F.broadcast(rows) if estimate_size_bytes(rows) <= MAX_BROADCAST_BYTES else rows
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows``, based on source file sizes."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def filter_by_values(rows: DataFrame, column: str, values_df: DataFrame) -> DataFrame:
    """Return the rows whose ``column`` value appears in the single-column ``values_df``.

    Short lists use an IN filter, which enables Parquet row group skipping; longer lists use a semi-join.
    """
    values = [row[0] for row in values_df.take(MAX_IN_LIST_SIZE + 1)]
    if len(values) <= MAX_IN_LIST_SIZE:
        return rows.filter(F.col(column).isin(values))
    return rows.join(
        broadcast_if_small(values_df.toDF(column)), column, "left_semi"
    ).select(*rows.columns)


def filter_by_keys(
    rows: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose key appears in ``keys_df``.

    Materialize ``keys_df`` first so that it is broadcast when small, which avoids shuffling ``rows``.
    """
    return join_null_safe(
        rows, broadcast_if_small(keys_df.select(*key)), key, "left_semi"
    )


def bit_mask(bit_index: Column) -> Column:
    """Return a bigint with only the bit at ``bit_index`` (0 to 63) set."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index.cast("int"))


def salt(unique_column: str) -> Column:
    """Return a deterministic salt bucket that distributes the rows of a skewed key across tasks."""
    return F.pmod(F.xxhash64(unique_column), F.lit(NUM_SALT_BUCKETS)).cast("int")

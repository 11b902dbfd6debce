"""Helpers for reshaping and aggregating DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def explode_rows(rows: Iterable[Mapping[str, Column | str | int | bool]]) -> Column:
    """Return a generator column that explodes each input row into ``rows``. Non-Column values become literals."""
    return F.inline(
        F.array(
            *(
                F.struct(*(F.lit(value).alias(name) for name, value in row.items()))
                for row in rows
            )
        )
    )


def total(value: str | Column, where: Column | None = None) -> Column:
    """Sum ``value`` over the rows matching the optional ``where`` condition, returning 0 if there are none."""
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.sum(value if where is None else F.when(where, value)), F.lit(0))

"""Migrate existing tables into a store, enforcing its constraints."""

from collections.abc import Mapping
from contextlib import nullcontext

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epistrata.operators import quality
from epistrata.sources.scratch import staged
from epistrata.sources.store import LINEAGE_REQUIRED, Store
from epistrata.tables import (
    DIM_DATE,
    DIM_LOCATION,
    FACTS,
    LAYER_TABLES,
    REJECTED_ROWS,
    Table,
)

_DIMENSIONS = (DIM_DATE, DIM_LOCATION)


def migrate(
    store: Store, sources: Mapping[Table, tuple[str, DataFrame]]
) -> dict[str, int]:
    """Atomically load five named source tables into an empty store; return the rejected row count for each.

    Rejected rows are written to ``refused_rows`` with the violation found by ``quality.with_violations`` and their
    values as JSON. After migration, the store also requires a source file on every raw and conformed row.
    """
    rejected_counts = {}
    with store.transaction() as transaction:
        if any(map(transaction.has, LAYER_TABLES)):
            raise ValueError(f"{store.root.path} already holds tables")
        transaction.marks[LINEAGE_REQUIRED] = 1
        for table in LAYER_TABLES:
            source_name, df = sources[table]
            parent_key_dfs = [
                transaction.read(parent).select(parent.id)
                for parent in _DIMENSIONS
                if table is FACTS
            ]
            df = quality.with_violations(
                df, table, parent_key_dfs, table in _DIMENSIONS
            )
            # Validating a table without a key needs no shuffle, so recomputing is cheaper than materializing.
            with staged(df, "judged") if table.key else nullcontext(df) as validated_df:
                transaction.append(
                    table, validated_df.filter("violation is null").drop("violation")
                )
                row_json = F.to_json(
                    F.struct(*table.columns),
                    {"ignoreNullFields": "false", "timeZone": "UTC"},
                )
                rejected_df = validated_df.filter("violation is not null").select(
                    F.lit(source_name), table.id, "violation", row_json
                )
                rejected_counts[source_name] = transaction.append(
                    REJECTED_ROWS,
                    rejected_df.toDF(*REJECTED_ROWS.columns).hint("rebalance"),
                )
    return rejected_counts

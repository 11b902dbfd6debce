"""Load the history needed for an incremental star schema load without scanning old conformed partitions.

Each fact depends on the previous seven reports for its location, regardless of their age. The store therefore tracks
a cutoff date a few weeks back (the *horizon*) and each location's last seven conformed rows before it (the *series
tails*). Together with the rows since the horizon, these cover locations that report daily, are new, or have long been
inactive. Older partitions are read only for changes dated before the horizon.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from epistrata.jobs.silver import CONFORMED_REPLACED_KEY, GOLD_WATERMARK_KEY
from epistrata.operators import series
from epistrata.operators.keys import filter_by_keys
from epistrata.operators.shaping import union_by_name
from epistrata.sources.scratch import materialize
from epistrata.sources.store import ALL_DAYS, Transaction
from epistrata.tables import CONFORMED, LOCATION, SERIES_TAILS

# The horizon advances to this many days before the latest busy day once it lags by twice as many.
HORIZON_DAYS = 14
# A busy day has at least this fraction of the peak daily row count. This ignores a few rows misdated far in the future.
BUSY_FRACTION = 0.1

# The last conformed table commit that has been loaded into the star schema.
_GOLD_COMMIT_KEY = "modelled_commit"
_HORIZON_KEY = "horizon"


def read_changes_with_context(
    transaction: Transaction,
    flag: Callable[[DataFrame], DataFrame],
    extra_fields: Sequence[StructField] = (),
) -> DataFrame | None:
    """Return the rows that ``flag`` marks as ``changed``, plus the history needed to compute their facts.

    Only data written since the last star schema load is checked for changes. Returns None if there are none.
    """
    gold_commit = transaction.marks.get(_GOLD_COMMIT_KEY)
    horizon = transaction.marks.get(_HORIZON_KEY)
    changes = series.Changes.of(
        flag(transaction.read(CONFORMED, extra_fields, after=gold_commit))
    )
    if not changes.days:
        return None
    if horizon is None:
        return series.get_required_history(
            flag(transaction.read(CONFORMED, extra_fields)), changes
        )

    old_days = range(ALL_DAYS.start, horizon)
    recent_days = range(horizon, ALL_DAYS.stop)
    dfs = [transaction.read(CONFORMED, extra_fields, recent_days)]
    if transaction.folders(CONFORMED, old_days, gold_commit):
        is_above_watermark = F.col("id") > F.lit(
            transaction.marks.get(GOLD_WATERMARK_KEY)
        )
        late_df = flag(
            transaction.read(CONFORMED, extra_fields, old_days, gold_commit)
        ).filter(F.col("changed") | is_above_watermark)
        late_df = materialize(late_df.drop("changed").hint("rebalance"), "late")
        # Appending is safe: a late-arriving row either belongs in its location's tail or is too old to matter.
        if transaction.append(SERIES_TAILS, late_df):
            dfs.append(
                filter_by_keys(
                    transaction.read(CONFORMED, extra_fields, old_days),
                    late_df,
                    LOCATION,
                )
            )
    return flag(
        series.counted(
            union_by_name([*dfs, transaction.read(SERIES_TAILS, extra_fields)])
        )
    )


def advance_gold_watermark(transaction: Transaction) -> None:
    transaction.marks[_GOLD_COMMIT_KEY] = transaction.last_write(CONFORMED)
    transaction.marks.pop(GOLD_WATERMARK_KEY, None)


def reset_incremental_state(transaction: Transaction) -> None:
    """Clear the series tails and horizon. Used by full loads, which do not track which old conformed rows changed."""
    transaction.clear(SERIES_TAILS)
    transaction.marks.pop(_HORIZON_KEY, None)


def advance_horizon(transaction: Transaction) -> None:
    """Initialize the horizon or advance a lagging one, provided the star schema is up to date.

    Only initialization requires a full table scan.
    """
    marks = transaction.marks
    if CONFORMED_REPLACED_KEY in marks or marks.get(
        _GOLD_COMMIT_KEY
    ) != transaction.last_write(CONFORMED):
        return
    horizon = marks.get(_HORIZON_KEY, ALL_DAYS.start)
    recent_df = transaction.read(CONFORMED, days=range(horizon, ALL_DAYS.stop))
    # Safe to collect: one row per calendar day.
    daily_counts = dict(recent_df.groupBy(F.unix_date("report_date")).count().collect())
    busy_threshold = BUSY_FRACTION * max(daily_counts.values(), default=0)
    latest_busy_day = max(
        (day for day, count in daily_counts.items() if count >= busy_threshold),
        default=horizon,
    )
    if latest_busy_day - horizon >= 2 * HORIZON_DAYS:
        marks[_HORIZON_KEY] = latest_busy_day - HORIZON_DAYS
        aged_out_df = transaction.read(
            CONFORMED, days=range(horizon, marks[_HORIZON_KEY])
        )
        transaction.replace(
            SERIES_TAILS,
            series.get_series_tails(
                union_by_name([aged_out_df, transaction.read(SERIES_TAILS)])
            ),
        )

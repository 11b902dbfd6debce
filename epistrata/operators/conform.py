"""Clean, cast and deduplicate raw text into one conformed row per date and location."""

from collections.abc import Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epistrata.countries import CountryRules
from epistrata.functions.dates import file_date, update_date
from epistrata.functions.numerals import case_count, coordinate
from epistrata.functions.text import is_blank, strip
from epistrata.operators.keys import (
    broadcast_if_small,
    join_null_safe,
    latest_full_rows,
)
from epistrata.operators.shaping import union_by_name
from epistrata.tables import COORDINATES, COUNTS, REPORT_KEY

# Maps raw column names to their equivalents in the legacy source schemas.
LEGACY_COLUMN_MAP = {
    "province_state": "province_state_v1",
    "country_region": "country_region_v1",
    "last_update": "last_update_v1",
    "lat": "latitude_v1",
    "long_": "longitude_v1",
}

VALUE_COLUMNS = (*COUNTS, *COORDINATES, "source_file")


class Precedence(Enum):
    """Conflict resolution strategy for incoming and stored rows with the same date and location."""

    LOAD_ORDER = "load-order"
    """Overwrite the stored row with the incoming row."""
    FILE_DATE = "file-date"
    """Overwrite the stored row unless it has a later file date."""
    STORED = "stored"
    """Keep the stored row."""
    REFUSE = "refuse"
    """Fail the load, as a unique constraint would."""


def coalesce_with_legacy(column: str) -> Column:
    """Return a raw column, falling back to its legacy equivalent when null."""
    return F.coalesce(column, LEGACY_COLUMN_MAP[column])


def with_report_date(raw: DataFrame) -> DataFrame:
    """Add ``report_date`` parsed from ``last_update``, falling back to the file date."""
    return raw.withColumn(
        "report_date",
        F.coalesce(
            update_date(coalesce_with_legacy("last_update")),
            file_date(F.col("_source_file")),
        ),
    )


def with_alias(rows: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add ``raw_name`` and ``canonical_name`` from the matching country alias, or nulls if there is no match."""
    return rows.join(
        broadcast_if_small(aliases),
        F.col("country_region") == F.col("raw_name"),
        "left",
    )


def with_exclusion(rows: DataFrame, excluded: DataFrame) -> DataFrame:
    """Add an ``excluded`` flag for rows whose country is on the list of non-country entities."""
    joined = rows.join(
        broadcast_if_small(excluded),
        F.col("country_region") == F.col("entity_name"),
        "left",
    )
    return joined.withColumn("excluded", F.isnotnull("entity_name")).drop("entity_name")


def with_clean_country(
    rows: DataFrame, spelling: Column, rules: CountryRules
) -> DataFrame:
    """Normalize ``spelling`` into ``country_region`` and add the ``mapped`` and ``excluded`` flags.

    The name is trimmed, then the alias mapping is applied once (not transitively).
    """
    return (
        rows.withColumn("country_region", strip(spelling))
        .transform(with_alias, rules.aliases)
        .withColumn("country_region", F.coalesce("canonical_name", "country_region"))
        .withColumn("mapped", F.isnotnull("raw_name"))
        .drop("raw_name", "canonical_name")
        .transform(with_exclusion, rules.excluded)
    )


def label(raw: DataFrame, rules: CountryRules) -> DataFrame:
    """Add the report date, location and rejection reason (``fault``, null if valid) without dropping any rows.

    The ``original`` struct preserves the raw row; Spark prunes it when unused.
    """
    rejection_reason = (
        F.when(F.isnull("_source_file"), "no_file")
        .when(F.isnull("report_date"), "no_date")
        .when(F.isnull("country_region"), "no_country")
        .when(F.col("country_region") == "", "blank_country")
        .when(F.col("excluded"), "excluded")
    )
    return (
        raw.withColumns(
            {
                "original": F.struct("*"),
                "province_state": coalesce_with_legacy("province_state"),
            }
        )
        .transform(with_report_date)
        .transform(with_clean_country, coalesce_with_legacy("country_region"), rules)
        .withColumn("fault", rejection_reason)
    )


def filter_valid_rows(labelled: DataFrame) -> DataFrame:
    """Return the labelled rows that have no rejection reason."""
    return labelled.filter("fault is null")


def is_validation_candidate() -> Column:
    """Return a predicate for valid labelled rows, allowing blank countries so that validation can detect them."""
    return F.expr("nvl(fault, 'blank_country') = 'blank_country' and not excluded")


def cast_and_deduplicate(labelled: DataFrame, by_file_date: bool = False) -> DataFrame:
    """Cast columns and keep the last loaded row per date and location; ``by_file_date`` ranks by file date first.

    Counties in the same province are treated as duplicates; ``raw_audit.province_totals`` sums them instead.
    The result includes the retained row's ``row_id`` and the row count per key before deduplication (``rivals``).
    """
    typed = labelled.select(
        *REPORT_KEY,
        *(case_count(F.col(column)).alias(column) for column in COUNTS),
        *(
            coordinate(coalesce_with_legacy(column)).alias(column)
            for column in COORDINATES
        ),
        F.col("_source_file").alias("source_file"),
        "row_id",
    )
    order_by = (
        F.struct(file_date(F.col("source_file")), "row_id")
        if by_file_date
        else "row_id"
    )
    return latest_full_rows(typed, REPORT_KEY, order_by, F.count("*").alias("rivals"))


def get_blank_country_rows(raw: DataFrame, rules: CountryRules) -> DataFrame:
    """Return the raw rows rejected only for a blank country, in the quarantine table schema."""
    # The first predicate is implied by the second, but lets Spark filter rows before parsing any dates.
    rejected = label(raw, rules).filter(
        "country_region = '' and fault = 'blank_country'"
    )
    # Rebalance to avoid small files: these rows are sparse, and each task that finds one would write its own file.
    return rejected.select("original.*", F.col("fault").alias("reason")).hint(
        "rebalance"
    )


def has_blank_country() -> Column:
    """Return a predicate for raw rows whose country is empty or only whitespace."""
    return is_blank(coalesce_with_legacy("country_region"))


def merge_reports(
    stored: DataFrame, incoming: DataFrame, precedence: Precedence
) -> DataFrame:
    """Upsert ``incoming`` into ``stored``, returning one row per key with its ``action`` and matched ``stored_id``.

    Stored duplicates resolve to the highest id. Inserted and updated rows have a null ``id``, so the store assigns
    a new one, which the next star schema load uses to detect them.
    """
    joined = _join_stored_and_incoming(stored, incoming)
    stored_is_newer = file_date(F.col("old.source_file")) > file_date(
        F.col("new.source_file")
    )
    on_conflict = {
        Precedence.LOAD_ORDER: F.lit("updated"),
        Precedence.FILE_DATE: F.when(stored_is_newer, "ignored").otherwise("updated"),
        Precedence.STORED: F.lit("ignored"),
        Precedence.REFUSE: F.raise_error(
            F.concat_ws(" ", F.lit("already stored:"), *REPORT_KEY)
        ),
    }[precedence]
    action = (
        F.when(F.isnull("old"), "inserted")
        .when(F.isnull("new"), "kept")
        .otherwise(on_conflict)
    )
    keep_stored = F.col("action").isin("kept", "ignored")
    return (
        joined.withColumn("action", action)
        .withColumn("chosen", F.when(keep_stored, F.col("old")).otherwise(F.col("new")))
        .select(
            F.when(keep_stored, F.col("stored_id")).alias("id"),
            *REPORT_KEY,
            "chosen.*",
            "action",
            "stored_id",
        )
    )


def diff_reports(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the changed reports, each with an ``action`` of ``inserted``, ``updated`` or ``deleted``.

    Deleted reports carry their old values. Duplicates in ``before`` resolve to the highest id.
    """
    joined = _join_stored_and_incoming(before, after)
    action = (
        F.when(F.isnull("old"), "inserted")
        .when(F.isnull("new"), "deleted")
        .otherwise("updated")
    )
    changed = joined.filter("not old <=> new").withColumn(
        "shown", F.coalesce("new", "old")
    )
    return changed.select(*REPORT_KEY, "shown.*", action.alias("action"))


def apply_differences(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply changes from ``diff_reports`` to ``stored``. Changed rows have a null ``id``, as in ``merge_reports``."""
    unchanged = join_null_safe(
        stored, changes.select(*REPORT_KEY), REPORT_KEY, "left_anti"
    )
    return union_by_name([unchanged, changes.filter("action != 'deleted'")])


def get_record_outcomes(
    labelled: DataFrame, upserted: DataFrame, output_columns: Sequence[str]
) -> DataFrame:
    """Return the outcome of each labelled record (_source_file, line_no) in a batch deduplicated by file date.

    ``upserted`` holds the conformed rows that the batch inserted or updated. Their source records include the
    ``action``, key and ``output_columns``; all others are marked ``quarantined``, ``dropped`` or ``superseded``.
    """
    deduplicated = cast_and_deduplicate(
        filter_valid_rows(labelled), by_file_date=True
    ).select(*REPORT_KEY, "row_id")
    records = labelled.select("row_id", "_source_file", "line_no", "fault")
    outcome = F.when(F.col("fault") == "blank_country", "quarantined").when(
        F.isnotnull("fault"), "dropped"
    )
    return records.join(
        join_null_safe(upserted, deduplicated, REPORT_KEY), "row_id", "left"
    ).select(
        F.col("_source_file").alias("source_file"),
        "line_no",
        F.coalesce(outcome, "action", F.lit("superseded")).alias("outcome"),
        *REPORT_KEY,
        *output_columns,
    )


def _join_stored_and_incoming(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the highest ``stored_id``, its ``old`` values and the incoming ``new`` values per key in either input."""
    values = F.struct(*VALUE_COLUMNS)
    combined = union_by_name(
        [
            stored.select(*REPORT_KEY, "id", values.alias("old")),
            incoming.select(*REPORT_KEY, values.alias("new")),
        ]
    )
    return combined.groupBy(*REPORT_KEY).agg(
        F.max("id").alias("stored_id"),
        F.max_by("old", "id").alias("old"),
        F.first("new", True).alias("new"),
    )

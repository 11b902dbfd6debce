"""Data quality checks for the stored layers: load validation, acceptance tests, constraints and reconciliation."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epistrata.functions.text import is_blank
from epistrata.operators.backlog import flag_new_dates
from epistrata.operators.conform import with_alias
from epistrata.operators.keys import broadcast_if_small
from epistrata.operators.series import AVERAGE_ROWS
from epistrata.operators.shaping import explode_rows, union_by_name, total
from epistrata.operators.star import Star, with_full_date
from epistrata.schedule import FULL_SCHEDULE, Schedule
from epistrata.tables import COUNTS, LOCATION, REPORT_KEY, TEXT, Table

MIN_RAW_ROWS = 1_000_000

_VALIDATED_COUNT_COLUMNS = ("confirmed", "deaths", "recovered")


def build_validation_report(
    cases: DataFrame, aliases: DataFrame, **extra_metrics: Column
) -> DataFrame:
    """Count the conformed rows that fail load validation, per column and rule, in a single table scan.

    Null provinces are counted but always pass, since country-level rows have no province. The alias rule also lists
    the offending ``names``, bounded by the number of aliases. The sums of any ``extra_metrics`` appear on every row.
    """
    row_rules = {
        (column, "null"): F.isnull(column)
        for column in (*REPORT_KEY, *_VALIDATED_COUNT_COLUMNS, "source_file")
    }
    row_rules |= {
        (column, "negative"): F.col(column) < 0 for column in _VALIDATED_COUNT_COLUMNS
    }
    by_country = cases.groupBy("country_region").agg(
        F.count("*").alias("rows"),
        *(
            F.count_if(is_violated).alias("_".join(rule))
            for rule, is_violated in row_rules.items()
        ),
        *(F.sum(value).alias(name) for name, value in extra_metrics.items()),
    )
    totals = with_alias(by_country, aliases).agg(
        *(
            total(name).alias(name)
            for name in (*map("_".join, row_rules), *extra_metrics)
        ),
        total("rows", is_blank(F.col("country_region"))).alias("country_region_blank"),
        total("rows", F.isnotnull("raw_name")).alias("country_region_alias"),
        F.sort_array(F.collect_set("raw_name")).alias("alias_names"),
    )
    rules = [*row_rules, ("country_region", "blank"), ("country_region", "alias")]
    counts = explode_rows(
        {"column_name": name, "rule": rule, "row_count": F.col(f"{name}_{rule}")}
        for name, rule in rules
    )
    return totals.select(counts, "alias_names", *extra_metrics).selectExpr(
        "column_name",
        "rule",
        "row_count",
        "row_count = 0 or column_name = 'province_state' as passed",
        "if(rule = 'alias', alias_names, array()) as names",
        *extra_metrics,
    )


def check_raw_table(raw: DataFrame, min_rows: int = MIN_RAW_ROWS) -> DataFrame:
    """Run acceptance tests on the raw table: row volume, lineage on every row, and counts stored as strings."""
    metrics = raw.agg(
        F.count("*").alias("raw_volume"),
        F.count_if(F.isnull("_source_file")).alias("raw_lineage"),
        F.lit(int(raw.schema["confirmed"].dataType != TEXT)).alias("raw_text_type"),
    )
    passed = F.when(
        F.col("test_name") == "raw_volume", F.col("observed") > min_rows
    ).otherwise(F.col("passed"))
    return _metrics_to_test_results(metrics).withColumn("passed", passed)


def check_conformed_table(
    cases: DataFrame, aliases: DataFrame, schedule: Schedule = FULL_SCHEDULE
) -> DataFrame:
    """Check the conformed table for negative counts, null dates, unmapped aliases, date range and duplicate keys."""
    spans_schedule = (F.min("report_date") == schedule.first) & (
        F.max("report_date") == schedule.last
    )
    negative_count = F.count_if((F.col("confirmed") < 0) | (F.col("deaths") < 0))
    by_key = cases.groupBy(*REPORT_KEY).agg(
        F.count("*").alias("rows"), negative_count.alias("negative")
    )
    metrics = with_alias(by_key, aliases).agg(
        total("negative").alias("negative_counts"),
        total("rows", F.isnull("report_date")).alias("null_dates"),
        total("rows", F.isnotnull("raw_name")).alias("alias_names"),
        F.when(spans_schedule, 0).otherwise(1).alias("date_range"),
        F.count_if(F.col("rows") > 1).alias("duplicate_keys"),
    )
    return _metrics_to_test_results(metrics)


def check_star_schema(
    star: Star, averages: DataFrame, schedule: Schedule = FULL_SCHEDULE
) -> DataFrame:
    """Run acceptance tests on the star schema's dates and on measures in the ``marts.fact_averages`` schema."""
    orphans = with_full_date(star.facts, star.dates, "left_anti").agg(
        F.count("*").alias("orphan_dates")
    )
    is_after_warmup = F.col("full_date") > schedule.first + timedelta(days=AVERAGE_ROWS)
    measure_metrics = averages.agg(
        F.count_if(is_after_warmup & F.isnull("moving_avg_7d")).alias(
            "missing_average"
        ),
        F.count_if(F.col("new_confirmed") < 0).alias("negative_new_cases"),
    )
    return _metrics_to_test_results(orphans, measure_metrics)


def find_duplicate_keys(cases: DataFrame) -> DataFrame:
    """Return duplicate (date, location) keys and flag those with conflicting counts."""
    has_conflict = F.greatest(*(F.min(column) != F.max(column) for column in COUNTS))
    by_key = cases.groupBy(*REPORT_KEY).agg(
        F.count("*").alias("row_count"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
        has_conflict.alias("conflicting"),
    )
    return by_key.filter("row_count > 1")


def find_orphan_facts(star: Star) -> DataFrame:
    """Return the facts whose date or location is missing from its dimension table."""
    locations = star.locations.select("location_id", F.lit(True).alias("located"))
    return (
        with_full_date(star.facts, star.dates, "left")
        .join(locations, "location_id", "left")
        .select(
            "cases_id",
            "date_id",
            "location_id",
            F.isnull("full_date").alias("missing_date"),
            F.isnull("located").alias("missing_location"),
        )
        .filter("missing_date or missing_location")
    )


def build_constraint_report(tables: Mapping[str, tuple[Table, DataFrame]]) -> DataFrame:
    """Count violations of each table's declared not-null, primary key and unique constraints.

    Duplicate natural keys are counted in two ways: treating nulls as equal, as the loads do, and excluding keys
    that contain a null, as an SQL unique constraint does.
    """
    metrics = union_by_name(
        table_metrics.withColumn("table_name", F.lit(name))
        for name, (table, rows) in tables.items()
        for table_metrics in _compute_constraint_metrics(table, rows)
    )
    columns = (
        "row_count",
        "null_rows",
        "repeated_ids",
        "repeated_keys",
        "repeated_keys_without_nulls",
    )
    return metrics.groupBy("table_name").agg(
        *(F.sum(column).alias(column) for column in columns)
    )


def with_violations(
    rows: DataFrame,
    table: Table,
    parent_ids: Sequence[DataFrame] = (),
    keep_min_id: bool = False,
) -> DataFrame:
    """Add a ``violation`` column with the first constraint each row violates, or null if it is valid.

    The checks are ``not_null`` (a required column or the source file is null), ``foreign_key`` (an id is missing from
    one of the single-column ``parent_ids``) and ``unique`` (another otherwise valid row has the same key and a higher
    id, or a lower id if ``keep_min_id`` is set).
    """
    validated = rows.withColumn(
        "violation", F.when(_any_null(table.required(with_lineage=True)), "not_null")
    )
    for ids in parent_ids:
        validated = _flag_unmatched_ids(
            validated, broadcast_if_small(ids), "foreign_key"
        )
    if not table.key:
        return validated
    # Join back on id rather than the natural key to avoid skew from hot keys.
    retained_id = (F.min if keep_min_id else F.max)(table.id).alias(table.id)
    deduplicated = (
        validated.filter("violation is null").groupBy(*table.key).agg(retained_id)
    )
    return _flag_unmatched_ids(validated, deduplicated.select(table.id), "unique")


def reconcile(cases: DataFrame, star: Star) -> DataFrame:
    """Compare facts with the conformed table for loaded dates and return missing, extra, duplicate or mismatched ones.

    A single aggregation compares both sides and deduplicates the conformed rows by highest id.
    """
    silver = (
        flag_new_dates(cases, star.dates)
        .filter("not is_new")
        .withColumnRenamed("report_date", "full_date")
    )
    key = ("full_date", *LOCATION)
    combined = union_by_name(
        [
            silver.select(*key, "id", *COUNTS),
            star.joined().select(*key, "cases_id", *COUNTS),
        ]
    )
    has_mismatch = F.greatest(
        *(F.max_by(column, "id") != F.max_by(column, "cases_id") for column in COUNTS)
    )
    fact_count = F.count("cases_id")
    discrepancy = (
        F.when(fact_count == 0, "missing")
        .when(F.count("id") == 0, "surplus")
        .when(fact_count > 1, "repeated")
        .when(has_mismatch, "different")
    )
    compared = combined.groupBy(*key).agg(
        discrepancy.alias("problem"),
        fact_count.alias("fact_count"),
        F.max_by("confirmed", "id").alias("silver_confirmed"),
        F.sum(F.when(F.isnotnull("cases_id"), F.col("confirmed"))).alias(
            "gold_confirmed"
        ),
    )
    return compared.filter("problem is not null")


def _flag_unmatched_ids(
    validated: DataFrame, ids: DataFrame, violation: str
) -> DataFrame:
    joined = validated.join(ids.withColumn("found", F.lit(True)), ids.columns, "left")
    return joined.withColumn(
        "violation", F.coalesce("violation", F.when(F.isnull("found"), violation))
    ).drop("found")


def _metrics_to_test_results(*metric_dfs: DataFrame) -> DataFrame:
    """Unpivot single-row DataFrames into one test result per metric. A test passes if its metric is 0."""
    results = union_by_name(
        df.unpivot([], df.columns, "test_name", "observed") for df in metric_dfs
    )
    return results.withColumn("passed", F.col("observed") == 0)


def _compute_constraint_metrics(
    table: Table, rows: DataFrame
) -> tuple[DataFrame, DataFrame]:
    required = table.required()
    is_duplicate = F.col("count") > 1
    by_key = rows.groupBy(*table.key).agg(
        F.count("*").alias("count"), F.count_if(_any_null(required)).alias("nulls")
    )
    key_metrics = by_key.agg(
        total("count").alias("row_count"),
        total("nulls").alias("null_rows"),
        F.count_if(is_duplicate).alias("repeated_keys"),
        F.count_if(is_duplicate & ~_any_null(table.key)).alias(
            "repeated_keys_without_nulls"
        ),
    )
    return key_metrics, rows.groupBy(table.id).count().agg(
        F.count_if(is_duplicate).alias("repeated_ids")
    )


def _any_null(columns: tuple[str, ...] | list[str]) -> Column:
    return F.expr(" or ".join(f"{column} is null" for column in columns))

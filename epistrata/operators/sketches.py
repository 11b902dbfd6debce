"""Approximate aggregations using fixed-size, mergeable sketches, so that only the sketches are shuffled."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epistrata.functions.dates import file_date
from epistrata.operators.conform import coalesce_with_legacy
from epistrata.operators.series import with_daily_increases
from epistrata.operators.shaping import union_by_name
from epistrata.tables import REPORT_COLUMNS

# HyperLogLog with 2^14 buckets has a standard error of about 0.8 percent.
HLL_BITS = 14
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def reporting_units(raw: DataFrame) -> DataFrame:
    """Estimate the number of distinct (country, province, county) keys in the files by month, by year and overall."""
    key_cols = (
        coalesce_with_legacy("country_region"),
        coalesce_with_legacy("province_state"),
        F.col("admin2"),
    )
    # xxhash64 skips nulls, so also hash null indicators to distinguish which columns are null.
    unit_hash = F.xxhash64(*key_cols, *(column.isNull() for column in key_cols))
    monthly_sketches = (
        raw.select(
            file_date(F.col("_source_file")).alias("day"), unit_hash.alias("unit")
        )
        .groupBy(F.year("day").alias("year"), F.month("day").alias("month"))
        .agg(
            F.hll_sketch_agg("unit", HLL_BITS).alias("sketch"),
            F.count("day").alias("dated_rows"),
        )
        .filter("dated_rows > 0")
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("unit_count")
    period_counts = monthly_sketches.groupingSets(
        [["year", "month"], ["year"]], "year", "month"
    ).agg(estimate)
    return union_by_name([period_counts, monthly_sketches.agg(estimate)])


def profile_columns(raw: DataFrame) -> DataFrame:
    """Return the null count, maximum length and approximate distinct count of each raw string column."""
    columns = ["_source_file", *REPORT_COLUMNS]
    # Values are hashed first because the sketch ignores empty strings.
    profiles = raw.selectExpr(*(f"""struct(
                count_if({column} is null) as null_count,
                max(length({column})) as max_length,
                hll_sketch_estimate(hll_sketch_agg(nvl2({column}, xxhash64({column}), null), {HLL_BITS}))
                    as distinct_count
            ) as {column}""" for column in columns))
    return profiles.unpivot([], columns, "column_name", "profile").select(
        "column_name", "profile.*"
    )


def new_case_quantiles(reports: DataFrame) -> DataFrame:
    """Return the report count and approximate ``QUANTILES`` of new cases per month."""
    quantiles = F.percentile_approx(
        F.col("new_confirmed").cast("int"), list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        with_daily_increases(reports)
        .groupBy(F.trunc("report_date", "month").alias("month_start"))
        .agg(F.count("*").alias("row_count"), quantiles.alias("quantiles"))
        .select(
            "month_start",
            "row_count",
            *(F.col("quantiles")[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )

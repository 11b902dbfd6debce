"""Data quality checks and profiling for the bronze, silver and gold layers."""

from pyspark.sql import DataFrame, SparkSession

from epistrata.operators import backlog, quality, series, sketches
from epistrata.operators.shaping import union_by_name
from epistrata.operators.star import Star
from epistrata.sources.data_folder import EXPORT_NAMES, DataFolder
from epistrata.tables import CONFORMED, DIM_DATE, FACTS, RAW, STAR_TABLES


def layer_test_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the eleven acceptance tests across the three layers. Measures are recomputed from the conformed table."""
    data_folder = DataFolder(spark, data_dir)
    conformed_df = data_folder.read(CONFORMED)
    measures_df = series.with_measures(series.counted(conformed_df)).withColumnRenamed(
        "report_date", "full_date"
    )
    return union_by_name(
        [
            quality.check_raw_table(data_folder.read_as_written(RAW)),
            quality.check_conformed_table(conformed_df, data_folder.rules().aliases),
            quality.check_star_schema(Star.of(data_folder), measures_df),
        ]
    )


def silver_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the load validation checks against the stored conformed table."""
    data_folder = DataFolder(spark, data_dir)
    return quality.build_validation_report(
        data_folder.read(CONFORMED), data_folder.rules().aliases
    )


def duplicate_report_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate (date, location) keys in the conformed table."""
    return quality.find_duplicate_keys(DataFolder(spark, data_dir).read(CONFORMED))


def orphan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored facts whose date or location key has no matching dimension row."""
    return quality.find_orphan_facts(Star.of(DataFolder(spark, data_dir)))


def constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report violations of key and not-null constraints, which Parquet does not enforce."""
    data_folder = DataFolder(spark, data_dir)
    tables = {
        EXPORT_NAMES[table]: (table, data_folder.read(table))
        for table in (CONFORMED, *STAR_TABLES)
    }
    return quality.build_constraint_report(tables)


def reconcile_silver_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored star schema with silver and return missing, extra, duplicate or stale facts."""
    data_folder = DataFolder(spark, data_dir)
    return quality.reconcile(data_folder.read(CONFORMED), Star.of(data_folder))


def layer_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each layer's date coverage and its lag behind the freshest layer, to identify stalled loads."""
    data_folder = DataFolder(spark, data_dir)
    return backlog.compute_freshness(
        data_folder.archive().delivery().records,
        *map(data_folder.read, (RAW, CONFORMED, DIM_DATE, FACTS))
    )


def approx_reporting_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct reporting units in the raw table per month, per year and overall."""
    return sketches.reporting_units(DataFolder(spark, data_dir).read(RAW))


def approx_raw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column's null count, max length and approximate cardinality to detect drift before cleaning."""
    return sketches.profile_columns(DataFolder(spark, data_dir).read(RAW))

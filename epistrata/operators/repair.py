"""Repair duplicate and stale data from earlier loads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epistrata.countries import CountryRules
from epistrata.operators.conform import with_alias, with_exclusion
from epistrata.operators.keys import (
    broadcast_if_small,
    join_null_safe,
    latest,
    latest_full_rows,
)
from epistrata.operators.series import with_measures
from epistrata.operators.star import Star, deduplicate_locations, with_full_date
from epistrata.tables import FACTS, LOCATION, REPORT_KEY


def find_reloaded_files(raw: DataFrame) -> DataFrame:
    """Return the files that were loaded more than once, with their latest ingestion time as ``last_load``."""
    loads_by_file = raw.filter("_source_file is not null").groupBy("_source_file")
    load_times = loads_by_file.agg(
        F.min("_ingested_at").alias("first_load"),
        F.max("_ingested_at").alias("last_load"),
    )
    return load_times.filter("first_load < last_load").drop("first_load")


def drop_superseded_loads(raw: DataFrame, reloaded_files: DataFrame) -> DataFrame:
    """Drop all but the latest load of each file returned by ``find_reloaded_files`` from the raw table."""
    joined = raw.join(broadcast_if_small(reloaded_files), "_source_file", "left")
    return joined.filter("last_load is null or _ingested_at = last_load").select(
        *raw.columns
    )


def with_current_names(cases: DataFrame, rules: CountryRules) -> DataFrame:
    """Apply the current aliases and exclusions to conformed rows, then deduplicate, keeping the highest id."""
    current_name = F.coalesce("canonical_name", "country_region")
    renamed = (
        cases.transform(with_alias, rules.aliases)
        .withColumns(
            {
                "renamed": current_name != F.col("country_region"),
                "country_region": current_name,
            }
        )
        .transform(with_exclusion, rules.excluded)
        .filter("not excluded")
    )
    return latest_full_rows(renamed, REPORT_KEY, "id").select(*cases.columns, "renamed")


def find_duplicate_location_ids(dim_location: DataFrame) -> DataFrame:
    """Map each duplicate ``location_id`` to ``first_id``, the lowest id for the same location."""
    canonical_ids = deduplicate_locations(dim_location).select(
        *LOCATION, F.col("location_id").alias("first_id")
    )
    joined = join_null_safe(dim_location, canonical_ids, LOCATION)
    return joined.filter("location_id != first_id").select("location_id", "first_id")


def remap_fact_location_ids(facts: DataFrame, id_mapping: DataFrame) -> DataFrame:
    """Remap facts using the result of ``find_duplicate_location_ids``, keeping the highest ``cases_id`` per key.

    ``merged_rows`` counts the facts merged into each output row. Ids missing from the dimension are left unchanged.
    """
    remapped = (
        facts.join(broadcast_if_small(id_mapping), "location_id", "left")
        .withColumn("location_id", F.coalesce("first_id", "location_id"))
        .drop("first_id")
    )
    return latest(remapped, FACTS.key, "cases_id", F.count("*").alias("merged_rows"))


def with_recomputed_measures(star: Star) -> DataFrame:
    """Recompute the fact measures from the stored counts, per ``location_id``.

    Facts missing from the date dimension cannot be ordered in a series, so they keep their existing measures.
    """
    dated_facts = with_full_date(star.facts, star.dates).withColumnRenamed(
        "full_date", "report_date"
    )
    recomputed = with_measures(dated_facts, ["location_id"]).select(
        *(F.col(c.name).cast(c.dataType) for c in FACTS.schema)
    )
    return recomputed.unionByName(with_full_date(star.facts, star.dates, "left_anti"))

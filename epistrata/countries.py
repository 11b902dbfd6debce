"""Alias and exclusion lists for normalizing country names."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Maps spellings found in the source files to canonical country names.
DEFAULT_ALIASES = {
    "Bahamas, The": "Bahamas",
    "Burma": "Myanmar",
    "Cabo Verde": "Cape Verde",
    "Czech Republic": "Czechia",
    "East Timor": "Timor-Leste",
    "Gambia, The": "Gambia",
    "Hong Kong SAR": "Hong Kong",
    "Iran (Islamic Republic of)": "Iran",
    "Ivory Coast": "Cote d'Ivoire",
    "Korea, North": "North Korea",
    "Korea, South": "South Korea",
    "Macao SAR": "Macau",
    "Mainland China": "China",
    "occupied Palestinian territory": "Palestine",
    "Republic of Ireland": "Ireland",
    "Republic of Korea": "South Korea",
    "Republic of Moldova": "Moldova",
    "Republic of the Congo": "Congo (Brazzaville)",
    "Reunion": "Réunion",
    "Russian Federation": "Russia",
    "Saint Barthelemy": "Saint Barthélemy",
    "St. Martin": "Saint Martin",
    "Taipei and environs": "Taiwan",
    "Taiwan*": "Taiwan",
    "The Bahamas": "Bahamas",
    "The Gambia": "Gambia",
    "US": "United States",
    "Vatican City": "Holy See",
    "Viet Nam": "Vietnam",
    "West Bank and Gaza": "Palestine",
}

# Non-country values found in the country column: ships, events and catch-all categories.
DEFAULT_EXCLUDED = (
    "Cruise Ship",
    "Diamond Princess",
    "MS Zaandam",
    "Summer Olympics 2020",
    "Winter Olympics 2022",
    "Others",
)


@dataclass(frozen=True)
class CountryRules:
    """Lookup tables ``aliases`` (raw_name, canonical_name) and ``excluded`` (entity_name).

    The first column of each is a unique key.
    """

    aliases: DataFrame
    excluded: DataFrame


def default_rules(spark: SparkSession) -> CountryRules:
    aliases = pa.table(
        {
            "raw_name": list(DEFAULT_ALIASES),
            "canonical_name": list(DEFAULT_ALIASES.values()),
        }
    )
    excluded = pa.table({"entity_name": list(DEFAULT_EXCLUDED)})
    return CountryRules(spark.createDataFrame(aliases), spark.createDataFrame(excluded))

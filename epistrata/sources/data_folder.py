"""A folder of Parquet tables exported from a live warehouse, with one ``NAME.parquet`` per table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from epistrata.countries import CountryRules, default_rules
from epistrata.sources.archive import Archive
from epistrata.sources.scratch import scratch_folder
from epistrata.sources.store import Store
from epistrata.tables import CONFORMED, DIM_DATE, DIM_LOCATION, FACTS, RAW, Table

# Export name for each layer table.
EXPORT_NAMES = {
    RAW: "raw_reports",
    CONFORMED: "case_reports",
    DIM_DATE: "loaded_dates",
    DIM_LOCATION: "loaded_locations",
    FACTS: "loaded_facts",
}


class DataFolder:
    """Read-only access to the exported tables. Schema columns missing from an export are read as null.

    For reports that only read the layer tables, ``path`` may also be a store root. The store is read at its latest
    commit and uses the default country rules unless it contains the alias and exclusion tables.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        store = Store(spark, path)
        snapshot = store.snapshot()
        self.store = store if snapshot.version else None
        self._root = store.root
        self._snapshot = snapshot if snapshot.version else None

    def path(self, table: Table) -> str:
        if self._snapshot:
            raise ValueError(
                f"{self._root.path} is a store, and this run needs a folder of exported tables"
            )
        return self._file(EXPORT_NAMES[table])

    def read(self, table: Table) -> DataFrame:
        return (
            self._snapshot.read(table)
            if self._snapshot
            else self._load(EXPORT_NAMES[table], table.schema)
        )

    def read_as_written(self, table: Table) -> DataFrame:
        """Read an exported table using the schema of its files instead of the declared schema."""
        return (
            self._snapshot.read(table)
            if self._snapshot
            else self.spark.read.parquet(self.path(table))
        )

    def rules(self) -> CountryRules:
        if self._snapshot and not self._root.holds("country_aliases.parquet"):
            return default_rules(self.spark)
        return CountryRules(
            self._load("country_aliases", "raw_name string, canonical_name string"),
            self._load("excluded_entities", "entity_name string"),
        )

    def has_archive(self) -> bool:
        return self._root.holds("landing_lines.parquet")

    def archive(self) -> Archive:
        return Archive(
            self._load(
                "landing_files",
                "file_name string, http_status int, header_line string, fetched_at timestamp",
            ),
            self._load(
                "landing_lines", "line_id bigint, file_name string, line_text string"
            ),
        )

    def scratch_landing(self, names: Sequence[str] | None = None) -> str:
        """Restore the archived files, or only those in ``names``, to a new landing folder and return its path."""
        archive = self.archive() if names is None else self.archive().only(names)
        folder = scratch_folder(self.spark, "landing").child("files")
        archive.restore(folder)
        return folder

    def scratch_store(self, *tables: Table) -> Store:
        """Create a scratch store with the given tables attached in place, without copying them."""
        store = Store(self.spark, scratch_folder(self.spark, "store").path)
        with store.transaction() as transaction:
            for table in tables:
                transaction.attach(table, self.path(table))
        return store

    def _file(self, name: str) -> str:
        return self._root.child(f"{name}.parquet")

    def _load(self, name: str, schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._file(name))

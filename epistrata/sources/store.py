"""The layer store: Parquet tables with atomic multi-table commits.

Spark writes every batch to a new folder. A small versioned JSON commit file then lists the folders that make up each
table, and readers use the latest version. As a result, a single rename publishes several tables, an interrupted job
leaves no visible changes, and no job overwrites files it is reading. Only one writer at a time is supported; if two
overlap, the later commit is rejected.
"""

import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from itertools import groupby

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from epistrata.sources import schemas
from epistrata.sources.files import Folder
from epistrata.tables import ALL_TABLES, DATE, LAYER_TABLES, Table

DEFAULT_PARTITION_DAYS = 42
# Flags in ``marks`` that make the store reject rows without a source file and refresh the catalog views on commit.
LINEAGE_REQUIRED = "lineage_required"
SCHEMAS_PUBLISHED = "schemas_published"
# Days are passed as a list or range of day numbers. This range covers every day.
ALL_DAYS = range(-(2**30), 2**30)

# Smaller values spread a write more evenly across tasks; larger values produce fewer files.
_DAYS_PER_WRITE_GROUP = 21
_PARTITION_COLUMN = "stretch"
_UNPARTITIONED = "all"
_ID_COLUMNS = frozenset(table.id for table in LAYER_TABLES)


class ConcurrentWriteError(RuntimeError):
    """Raised when another job commits first. The transaction is rolled back and should be retried."""


class MissingValueError(ValueError):
    """Raised when a write has a null in a required column. The transaction is not committed."""


@dataclass
class _TableManifest:
    """The storage locations of one table's data."""

    folders: dict[str, list[str]] = field(default_factory=dict)
    attached: str | None = None
    attached_ids_known: bool = False
    # Day numbers whose attached rows have since been rewritten into ``folders``.
    superseded: list[int] = field(default_factory=list)
    # For each folder of a partitioned table: the commit version that added it, and its min and max day numbers.
    spans: dict[str, list[int]] = field(default_factory=dict)

    def drop(self, removed: set[str]) -> None:
        self.folders = {
            key: [name for name in names if name not in removed]
            for key, names in self.folders.items()
        }
        self.spans = {
            name: span for name, span in self.spans.items() if name not in removed
        }

    def covers(
        self, folder: str, days: Sequence[int] | None, after: int | None
    ) -> bool:
        if folder not in self.spans:
            return True
        version, min_day, max_day = self.spans[folder]
        return version > (after or 0) and (
            days is None or any(day in days for day in range(min_day, max_day + 1))
        )


class Snapshot:
    """A read-only view of all tables as of one commit, isolated from later commits."""

    def __init__(self, spark: SparkSession, root: Folder, version: int, commit: dict):
        self.spark = spark
        self.version = version
        self.marks: dict[str, int] = commit.get("marks", {})
        self._root = root
        self._partition_days: int = commit["partition_days"]
        self._last_ids: dict[str, int] = commit.get("last_ids", {})
        self._tables = {
            name: _TableManifest(**manifest)
            for name, manifest in commit.get("tables", {}).items()
        }

    def has(self, table: Table) -> bool:
        return table.name in self._tables

    def folders(
        self, table: Table, days: Sequence[int] | None = None, after: int | None = None
    ) -> list[str]:
        """Return the table's data folders relative to the root, pruned by ``days`` and ``after`` as in ``read``."""
        manifest = self._tables.get(table.name, _TableManifest())
        return [
            name
            for names in manifest.folders.values()
            for name in names
            if manifest.covers(name, days, after)
        ]

    def last_write(self, table: Table) -> int:
        """Return the latest commit version that added a folder to a partitioned table, or 0 if there is none."""
        return max(
            (
                span[0]
                for span in self._tables.get(
                    table.name, _TableManifest()
                ).spans.values()
            ),
            default=0,
        )

    def read(
        self,
        table: Table,
        audit_fields: Sequence[StructField] = (),
        days: Sequence[int] | None = None,
        after: int | None = None,
    ) -> DataFrame:
        """Read a table, returning an empty DataFrame if it was never written.

        A job may write audit columns outside the declared schema to record what it did to each row. They are returned
        only if listed in ``audit_fields``, and are null for rows written without them. A partitioned table can be
        filtered to specific ``days`` or to data written ``after`` a commit version; other folders are not opened.
        """
        schema = StructType([*table.schema.fields, *audit_fields])
        df = self._own_rows(self.folders(table, days, after), schema)
        if after is None:
            df = self._attached_rows(table, schema).unionByName(df)
        return df if days is None else df.filter(_day_predicate(table, days))

    def _as_sql(self, table: Table) -> str:
        manifest = self._tables.get(table.name, _TableManifest())
        query = schemas.select_from_files(
            self.spark, table, self._root.path, self.folders(table)
        )
        if manifest.attached:
            folder, _, name = manifest.attached.rpartition("/")
            attached_query = schemas.select_from_files(
                self.spark, table, folder, [name]
            )
            query += f" UNION ALL {attached_query} WHERE NOT {_day_predicate(table, manifest.superseded)}"
        return query

    def _own_rows(self, folders: list[str], schema: StructType) -> DataFrame:
        return self._scan([self._root.child(name) for name in folders], schema)

    def _attached_rows(self, table: Table, schema: StructType) -> DataFrame:
        manifest = self._tables.get(table.name, _TableManifest())
        df = self._scan([manifest.attached] if manifest.attached else [], schema)
        return (
            df.filter(f"not {_day_predicate(table, manifest.superseded)}")
            if manifest.superseded
            else df
        )

    def _scan(self, paths: list[str], schema: StructType) -> DataFrame:
        if not paths:
            return (
                self.spark.range(0)
                .selectExpr(*(_cast_to_field("null", column) for column in schema))
                .limit(0)
            )
        return (
            self.spark.read.schema(schema)
            .parquet(*paths)
            .selectExpr(*schema.fieldNames())
        )


class Transaction(Snapshot):
    """A writable snapshot that reads its own writes. Write methods return the number of rows written.

    Rows without a surrogate key are assigned one greater than any used so far. ``marks`` are committed atomically
    with the tables, so jobs can use them to checkpoint their progress.
    """

    def __init__(self, spark: SparkSession, root: Folder, version: int, commit: dict):
        super().__init__(spark, root, version, commit)
        self._written: list[str] = []

    def attach(self, table: Table, path: str) -> None:
        """Register external Parquet files as the table's data without copying them. They are never modified."""
        self._tables[table.name] = _TableManifest(
            attached=Folder(self.spark, path).path
        )

    def clear(self, table: Table) -> None:
        """Truncate the table. Its surrogate keys are not reused."""
        if table.id:
            self.last_id(table)
        self._tables.pop(table.name, None)

    def append(self, table: Table, df: DataFrame) -> int:
        """Write a batch to a new folder. A null in a required column raises ``MissingValueError``."""
        batch_folder = f"{table.name}/{uuid.uuid4().hex}"
        required_columns = table.required(LINEAGE_REQUIRED in self.marks)
        self._written.append(batch_folder)
        null_checks = " ".join(
            f"when {column} is null then '{column}'" for column in required_columns
        )
        metric_exprs = [
            F.count("*").alias("row_count"),
            F.expr(f"max(case {null_checks} end) as lacking"),
        ]
        if table.day:
            metric_exprs.append(F.collect_set(_day_number(table)).alias("days"))
        observation = Observation()
        observed_df = self._lay_out(table, df).observe(
            observation, *metric_exprs, *_max_ids(table)
        )
        observed_df.write.partitionBy([_PARTITION_COLUMN] if table.day else []).parquet(
            self._root.child(batch_folder)
        )

        metrics = observation.get
        if metrics["lacking"]:
            raise MissingValueError(
                f"{table.name}.{metrics['lacking']} must not be null"
            )
        if metrics["row_count"]:
            self._remember_ids(metrics)
            self._add_folders(
                self._tables.setdefault(table.name, _TableManifest()),
                batch_folder,
                metrics.get("days"),
            )
        else:
            self._root.discard(batch_folder)
        return metrics["row_count"]

    def replace(self, table: Table, df: DataFrame) -> int:
        self.clear(table)
        return self.append(table, df)

    def remove(self, table: Table, condition: Column) -> None:
        """Delete the rows that match ``condition``, rewriting only the batches that contain them."""
        manifest = self._tables.get(table.name, _TableManifest())
        folder_col = F.regexp_extract(
            F.input_file_name(),
            f"({table.name}/[0-9a-f]+(?:/{_PARTITION_COLUMN}=-?\\d+)?)/[^/]+$",
            1,
        )
        # Safe to collect: at most one row per folder in the commit.
        matches = (
            self._own_rows(self.folders(table), table.schema)
            .filter(condition)
            .select(folder_col)
            .distinct()
            .collect()
        )
        folders = [folder for (folder,) in matches]
        existing_df = self._own_rows(folders, table.schema)
        attached_df = self._attached_rows(table, table.schema)
        manifest.drop(set(folders))
        if not attached_df.filter(condition).isEmpty():
            self.last_id(table)
            existing_df, manifest.attached = existing_df.unionByName(attached_df), None
        self.append(table, existing_df.filter(~condition.eqNullSafe(True)))

    def merge(
        self,
        table: Table,
        incoming_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        days_from: DataFrame | None = None,
    ) -> int:
        """Upsert rows, which must be unique on the table's natural key.

        Existing folders whose day range overlaps the incoming days, and any attached rows on those days, are rewritten
        as ``merge_fn(existing_df, incoming_df)``. Incoming rows with no overlap are appended unchanged, and the rest of
        the table is untouched. ``incoming_df`` is evaluated more than once, so materialize it if it is expensive, or
        pass a cheaper DataFrame covering the same days as ``days_from``.
        """
        if not self.has(table):
            return self.append(table, incoming_df)
        manifest = self._tables[table.name]
        days = collect_day_numbers(
            incoming_df if days_from is None else days_from, table
        )
        overlap_days = [
            day for day in days if manifest.attached or self.folders(table, [day])
        ]
        if not overlap_days:
            return self.append(table, incoming_df)

        folders = self.folders(table, overlap_days)
        existing_df = self._own_rows(folders, table.schema)
        manifest.drop(set(folders))
        if manifest.attached:
            existing_df = existing_df.unionByName(
                self._attached_rows(table, table.schema).filter(
                    _day_predicate(table, days)
                )
            )
            manifest.superseded = sorted({*manifest.superseded, *days})
        if overlap_days == days:
            return self.append(table, merge_fn(existing_df, incoming_df))
        # Write new days to separate folders; otherwise a folder that is rewritten daily would keep growing.
        appended_count = self.append(
            table, incoming_df.filter(f"not {_day_predicate(table, overlap_days)}")
        )
        return appended_count + self.append(
            table,
            merge_fn(
                existing_df, incoming_df.filter(_day_predicate(table, overlap_days))
            ),
        )

    def last_id(self, table: Table) -> int:
        """Return the highest surrogate key used by the table or referenced by another table, or 0 if there is none.

        Including foreign keys prevents a new dimension row from accidentally matching orphaned facts.
        """
        for layer_table in LAYER_TABLES:
            manifest = self._tables.get(layer_table.name, _TableManifest())
            if (
                table.id in layer_table.columns
                and manifest.attached
                and not manifest.attached_ids_known
            ):
                attached_df = self._scan([manifest.attached], layer_table.schema)
                self._remember_ids(
                    attached_df.select(*_max_ids(layer_table)).first().asDict()
                )
                manifest.attached_ids_known = True
        return self._last_ids.get(table.id, 0)

    def _add_folders(
        self, manifest: _TableManifest, batch_folder: str, days: list[int] | None
    ) -> None:
        if days is None:
            manifest.folders.setdefault(_UNPARTITIONED, []).append(batch_folder)
        for partition, (first_day, *later_days) in groupby(
            sorted(days or []), lambda day: day // self._partition_days
        ):
            folder = f"{batch_folder}/{_PARTITION_COLUMN}={partition}"
            manifest.folders.setdefault(str(partition), []).append(folder)
            manifest.spans[folder] = [
                self.version + 1,
                first_day,
                max(later_days, default=first_day),
            ]

    def _lay_out(self, table: Table, df: DataFrame) -> DataFrame:
        """Cast rows to the table's schema, cluster them by partition, and assign missing surrogate keys."""
        input_columns = df.columns
        cast_exprs = [
            _cast_to_field(
                column.name if column.name in input_columns else "null", column
            )
            for column in table.schema
        ]
        df = df.selectExpr(
            *cast_exprs, *(name for name in input_columns if name not in table.columns)
        )
        if table.day:
            # Rebalancing splits large write groups across tasks and coalesces small ones.
            write_group = F.floor(_day_number(table) / _DAYS_PER_WRITE_GROUP)
            df = df.withColumns(
                {_PARTITION_COLUMN: self._partition_of(table), "_run": write_group}
            )
            df = df.hint("rebalance", _PARTITION_COLUMN, "_run").drop("_run")
            df = df.sortWithinPartitions(_PARTITION_COLUMN, *table.key)
        if table.id:
            # Each write task has its own ID range and no shuffle follows, so retries cannot produce duplicate IDs.
            new_id = F.monotonically_increasing_id() + (self.last_id(table) + 1)
            df = df.withColumn(table.id, F.coalesce(table.id, new_id))
        return df

    def _partition_of(self, table: Table) -> Column:
        return F.floor(_day_number(table) / self._partition_days)

    def _remember_ids(self, max_ids: dict) -> None:
        for column in _ID_COLUMNS & max_ids.keys():
            self._last_ids[column] = max(
                self._last_ids.get(column, 0), max_ids[column] or 0
            )

    def _visible_state(self) -> str:
        locations = {
            name: (manifest.folders, manifest.attached, manifest.superseded)
            for name, manifest in self._tables.items()
        }
        return json.dumps([locations, self.marks], sort_keys=True)

    def _commit_text(self) -> str:
        commit = {
            "partition_days": self._partition_days,
            "last_ids": self._last_ids,
            "marks": self.marks,
            "tables": {
                name: asdict(manifest) for name, manifest in self._tables.items()
            },
        }
        return json.dumps(commit, indent=1, sort_keys=True)

    def _roll_back(self) -> None:
        for batch_folder in self._written:
            self._root.discard(batch_folder)


class Store:
    """A transactional store for the tables under one root folder.

    ``partition_days`` is the number of days per partition of the conformed and fact tables, which bounds how much a
    merge rewrites for a late-arriving row. Use 1 when a day holds gigabytes. It cannot change after the first commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        partition_days: int = DEFAULT_PARTITION_DAYS,
    ):
        if partition_days < 1:
            raise ValueError("partition_days must be at least 1")
        self.spark = spark
        self.root = Folder(spark, root)
        self._commits = Folder(spark, self.root.child("_commits"))
        self._partition_days = partition_days

    def snapshot(self) -> Snapshot:
        return Snapshot(self.spark, self.root, *self._latest_commit())

    def read(self, table: Table, audit_fields: Sequence[StructField] = ()) -> DataFrame:
        """Read the latest version of a table. Use ``snapshot`` to read several tables from the same commit."""
        return self.snapshot().read(table, audit_fields)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Yield a transaction that commits when the block exits, or rolls back if it raises."""
        transaction = Transaction(self.spark, self.root, *self._latest_commit())
        initial_state = transaction._visible_state()
        try:
            yield transaction
        except Exception:
            transaction._roll_back()
            raise
        if transaction.version > 0 and transaction._visible_state() == initial_state:
            return
        try:
            self._commits.publish(
                _commit_file_name(transaction.version + 1),
                transaction._commit_text().encode(),
            )
        except FileExistsError as error:
            transaction._roll_back()
            raise ConcurrentWriteError(
                f"another job has changed {self.root.path}"
            ) from error
        if SCHEMAS_PUBLISHED in transaction.marks:
            self.define_schemas()

    def define_schemas(self) -> None:
        """Point the bronze, silver and gold catalog views at the latest snapshot."""
        snapshot = self.snapshot()
        schemas.define_schemas(
            self.spark, {table: snapshot._as_sql(table) for table in LAYER_TABLES}
        )

    def unused_folders(self) -> list[str]:
        """Return data folders not referenced by the latest commit. They are safe to delete while no job is running."""
        snapshot = self.snapshot()
        unused = []
        for table in ALL_TABLES:
            pattern = (
                f"{table.name}/*/{_PARTITION_COLUMN}=*"
                if table.day
                else f"{table.name}/*"
            )
            unused += set(self.root.matches(pattern)).difference(
                snapshot.folders(table)
            )
        return sorted(map(self.root.child, unused))

    def _latest_commit(self) -> tuple[int, dict]:
        """Find the latest commit by exponential search. Versions are contiguous, so no directory listing is needed."""
        version, step = 0, 1
        while self._commits.holds(_commit_file_name(version + step)):
            version, step = version + step, 2 * step
        while step := step // 2:
            version += step * self._commits.holds(_commit_file_name(version + step))
        if not version:
            return 0, {"partition_days": self._partition_days}
        return version, json.loads(self._commits.read_text(_commit_file_name(version)))


def collect_day_numbers(df: DataFrame, table: Table) -> list[int]:
    """Collect the sorted, distinct day numbers in a partitioned table's rows: at most one value per calendar day."""
    return sorted(df.select(F.collect_set(_day_number(table))).first()[0])


def _commit_file_name(version: int) -> str:
    return f"{version:012d}.json"


def _cast_to_field(expression: str, column: StructField) -> str:
    return f"cast({expression} as {column.dataType.simpleString()}) as {column.name}"


def _day_number(table: Table) -> Column:
    return (
        F.unix_date(table.day)
        if table.schema[table.day].dataType == DATE
        else F.col(table.day)
    )


def _day_predicate(table: Table, day_numbers: Sequence[int]) -> str:
    """Build a SQL predicate that compares the day column directly to literals, so Parquet can skip row groups."""
    if not day_numbers:
        return "false"
    to_literal = (
        "date_from_unix_date({})" if table.schema[table.day].dataType == DATE else "{}L"
    ).format
    if isinstance(day_numbers, range):
        return f"({table.day} between {to_literal(day_numbers[0])} and {to_literal(day_numbers[-1])})"
    return f"({table.day} in ({', '.join(map(to_literal, day_numbers))}))"


def _max_ids(table: Table) -> list[Column]:
    return [
        F.max(column).alias(column) for column in table.columns if column in _ID_COLUMNS
    ]

"""Intermediate results that survive the loss of an executor."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from epistrata.session import setting
from epistrata.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_folders_in_scope: ContextVar[list[Folder] | None] = ContextVar(
    "folders_in_scope", default=None
)


def scratch_folder(spark: SparkSession, label: str, lasting: bool = False) -> Folder:
    """A new folder inside the cluster's shared checkpoint folder.

    It is removed when the enclosing ``scratch_scope`` ends or, if there is none or it is ``lasting``, when the
    application does.
    """
    folder = Folder(spark, f"{_shared_root(spark)}/{label}-{uuid.uuid4().hex}")
    folder.create(remove_at_exit=True)
    if not lasting and (folders := _folders_in_scope.get()) is not None:
        folders.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove, at the end of a block or a decorated function, the scratch folders that were made within it."""
    folders: list[Folder] = []
    token = _folders_in_scope.set(folders)
    try:
        yield
    finally:
        _folders_in_scope.reset(token)
        for folder in folders:
            folder.remove()


def materialize(rows: DataFrame, label: str, **options: str) -> DataFrame:
    """Compute ``rows`` once, into the shared folder, and read them from there. ``options`` go to the Parquet writer.

    That cuts their lineage, and shows Spark their true size, by which a join decides whether to broadcast them.
    """
    return _write_and_read(rows, scratch_folder(rows.sparkSession, label), **options)


@contextmanager
def staged(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like ``materialize``, for rows that are needed only within a block."""
    folder = scratch_folder(rows.sparkSession, label)
    try:
        yield _write_and_read(rows, folder)
    finally:
        folder.remove()


def materialized(compute: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make a function of a DataFrame store its result, and remove whatever it stored on the way."""

    @wraps(compute)
    def run(rows: DataFrame, *args, **kwargs) -> DataFrame:
        folder = scratch_folder(rows.sparkSession, compute.__name__.strip("_"))
        with scratch_scope():
            return _write_and_read(compute(rows, *args, **kwargs), folder)

    return run


def _write_and_read(rows: DataFrame, folder: Folder, **options: str) -> DataFrame:
    # Nothing reads the shuffle files behind a written table again, so they need not wait for a garbage collection.
    with setting(rows.sparkSession, SHUFFLE_CLEANUP_SETTING, "true"):
        rows.write.options(**options).parquet(folder.child("rows"))
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.child("rows"))


def _shared_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if root:
        return root
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="epistrata-"))
    return context.getCheckpointDir()

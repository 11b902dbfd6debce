"""Distribute this package to the executors for use in Python tasks."""

import io
import threading
import zipfile
from importlib import resources
from importlib.resources.abc import Traversable
from weakref import WeakSet

from pyspark.sql import SparkSession

from epistrata.sources.scratch import scratch_folder

_PACKAGE = __name__.partition(".")[0]
_supplied_contexts = WeakSet()
_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Ship this package as a zip so executors can import it without installing it. Runs once per SparkContext."""
    with _lock:
        if spark.sparkContext in _supplied_contexts:
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            _add_sources(archive, resources.files(_PACKAGE), _PACKAGE)
        folder = scratch_folder(spark, "code", lasting=True)
        zip_name = f"{_PACKAGE}-tasks.zip"
        folder.publish(zip_name, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(folder.child(zip_name))
        _supplied_contexts.add(spark.sparkContext)


def _add_sources(archive: zipfile.ZipFile, folder: Traversable, path: str) -> None:
    for entry in folder.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{path}/{entry.name}", entry.read_bytes())

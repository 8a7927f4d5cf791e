"""Distribute this package to Python workers on the executors."""

from __future__ import annotations

import io
import os
import threading
import weakref
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from fieldcast.sources.scratch import create_scratch_folder
from fieldcast.sources.storage import Folder

_ARCHIVE_NAME = "fieldcast-for-tasks.zip"
_shipped_contexts = weakref.WeakSet()
_ship_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable on executors, even if it isn't installed there."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _ship_lock:
        if sc in _shipped_contexts:
            return
        if sc.master.partition("[")[0] == "local":
            paths = [sc.environment.get("PYTHONPATH"), str(package_dir.parent)]
            sc.environment["PYTHONPATH"] = os.pathsep.join(filter(None, paths))
        else:
            folder = Folder(spark, create_scratch_folder(spark, "code"))
            folder.write_bytes(_ARCHIVE_NAME, _zip_package(package_dir))
            sc.addPyFile((folder / _ARCHIVE_NAME).uri)
        _shipped_contexts.add(sc)


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for path in package_dir.rglob("*.py"):
            archive.writestr(
                path.relative_to(package_dir.parent).as_posix(), path.read_bytes()
            )
    return buffer.getvalue()

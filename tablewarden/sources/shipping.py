"""Distribute this library to executors, which may not have it installed."""

import io
import threading
import weakref
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from tablewarden.sources import files
from tablewarden.sources.scratch import application_folder

_shipped_to = weakref.WeakSet()
_SHIPPING_LOCK = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on executors. No-op if it was submitted as an archive."""
    package_dir = Path(__file__).parents[1]
    sc = spark.sparkContext
    with _SHIPPING_LOCK:
        if sc in _shipped_to or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module in package_dir.rglob("*.py"):
                archive.write(module, module.relative_to(package_dir.parent))
        path = files.qualify_path(
            spark, f"{application_folder(spark)}/{package_dir.name}-modules.zip"
        )
        if not files.exists(spark, path):
            files.create_file_atomically(spark, path, buffer.getvalue())
        sc.addPyFile(path)
        _shipped_to.add(sc)

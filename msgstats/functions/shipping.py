"""Making this package importable in the Python workers that run its pandas UDFs.

UDFs defined in this package are pickled by reference, so every executor's
Python worker must be able to import ``msgstats``. If it is not installed there,
the package is zipped once per driver process and added with ``addPyFile``;
Spark then copies it to every executor.
"""

from __future__ import annotations

import os
import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

_shipped: set[str] = set()


def _package_zip() -> str:
    root = Path(__file__).resolve().parents[1]
    folder = tempfile.mkdtemp(prefix="msgstats-pyfiles-")
    target = os.path.join(folder, "msgstats.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as archive:
        for path in root.rglob("*"):
            if path.is_file() and "__pycache__" not in path.parts:
                archive.write(path, Path("msgstats") / path.relative_to(root))
    return target


def ensure_importable(spark: SparkSession | None = None) -> None:
    """Add this package to the executors' Python path once per SparkContext."""
    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        return
    context_id = spark.sparkContext.applicationId
    if context_id in _shipped:
        return
    spark.sparkContext.addPyFile(_package_zip())
    _shipped.add(context_id)

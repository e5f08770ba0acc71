"""Distribute the package to executors, for operators that run NumPy inside their tasks."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from orderwake.session import new_work_folder
from orderwake.sources.locations import Location

_PACKAGE = Path(__file__).resolve().parents[1]
_ARCHIVE_NAME = "orderwake-tasks.zip"


def ship_package(spark: SparkSession) -> None:
    """Zip the package and add it to the executors' Python path, once per application."""
    sc = spark.sparkContext
    if not _PACKAGE.is_dir() or any(
        name.endswith(_ARCHIVE_NAME) for name in sc.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(_PACKAGE.rglob("*.py")):
            archive.writestr(
                source.relative_to(_PACKAGE.parent).as_posix(), source.read_bytes()
            )
    target = Location(spark, new_work_folder(spark)) / _ARCHIVE_NAME
    target.create_bytes(buffer.getvalue())
    sc.addPyFile(target.qualified())

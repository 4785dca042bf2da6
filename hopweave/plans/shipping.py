"""Distribute this package to the executors so that Python UDFs can import it."""

import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from hopweave.plans.staging import scratch_path
from hopweave.sources.folders import Folder

_PACKAGE = Path(__file__).parents[1]
_ARCHIVE = f"{_PACKAGE.name}_code.zip"


def ship_package(spark: SparkSession) -> None:
    """Zip the package and send it to the executors once per application, unless it was loaded from an archive."""
    sc = spark.sparkContext
    if not _PACKAGE.is_dir() or any(path.endswith(_ARCHIVE) for path in sc.listFiles):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module_path in _PACKAGE.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(_PACKAGE.parent).as_posix(),
                module_path.read_bytes(),
            )
    folder = Folder(spark, scratch_path(spark, "code"))
    folder.publish(_ARCHIVE, buffer.getvalue())
    sc.addPyFile(f"{folder.uri()}/{_ARCHIVE}")

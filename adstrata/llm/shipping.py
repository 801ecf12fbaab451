"""Make this package importable on executors when it is installed only on the driver."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

import adstrata
from adstrata.sources import files
from adstrata.sources.scratch import create_scratch_folder

_ARCHIVE = "adstrata.zip"


def ship_package(spark: SparkSession) -> None:
    """Zip the package sources and distribute them to all executors, once per application."""
    sc = spark.sparkContext
    if any(path.endswith(f"/{_ARCHIVE}") for path in sc.listFiles):
        return
    package_root = Path(adstrata.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in sorted(package_root.rglob("*.py")):
            archive.write(source, source.relative_to(package_root.parent))
    path = files.child(create_scratch_folder(spark), _ARCHIVE)
    files.create_file(spark, path, buffer.getvalue())
    sc.addPyFile(files.qualify_path(spark, path))

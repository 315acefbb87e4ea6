"""Distribute this package so that the executors' Python workers can import it."""

import io
from pathlib import Path
from weakref import WeakSet
from zipfile import ZIP_DEFLATED, ZipFile

from pyspark import SparkContext
from pyspark.sql import SparkSession

from tillstream.storage import ScratchFolder, get_run_folder

_ARCHIVE_NAME = "tillstream-code.zip"
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Zip the package and distribute it to the executors, once per SparkContext.

    Does nothing if the package was imported from an archive, since ``--py-files`` has already distributed it.
    """
    package_dir = Path(__file__).parent
    if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED, strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    folder = ScratchFolder(get_run_folder(spark), "code")
    folder.write_bytes(_ARCHIVE_NAME, buffer.getvalue())
    spark.sparkContext.addPyFile((folder / _ARCHIVE_NAME).path)
    _shipped_contexts.add(spark.sparkContext)

"""Distribute the library to executors, for the few jobs whose tasks run Python."""

import io
import threading
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from tillhouse.storage.folders import Folder
from tillhouse.storage.scratch import create_scratch_folder

PACKAGE_DIR = Path(__file__).parent

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_SHIPPING_LOCK = threading.Lock()


def _zip_modules() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in sorted(PACKAGE_DIR.rglob("*.py")):
            archive.write(module, module.relative_to(PACKAGE_DIR.parent))
    return buffer.getvalue()


def ship_library(spark: SparkSession) -> None:
    """Distribute the package's modules to the executors via shared storage, once per application.

    Does nothing if the package was imported from an archive, since ``--py-files`` has already distributed it.
    """
    with _SHIPPING_LOCK:
        if spark.sparkContext not in _shipped_contexts and PACKAGE_DIR.is_dir():
            folder = Folder(spark, create_scratch_folder(spark))
            archive_name = f"{PACKAGE_DIR.name}-modules.zip"
            folder.publish(archive_name, _zip_modules())
            spark.sparkContext.addPyFile(f"{folder.uri}/{archive_name}")
            _shipped_contexts.add(spark.sparkContext)

"""Distribute this package to executors so their Python workers can import it."""

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ordermill.sources.files import ScratchFolder
from ordermill.sources.workspace import get_checkpoint_dir

RecordBatches = Iterator[pa.RecordBatch]

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_shipped_contexts: WeakSet = WeakSet()
_ship_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Distribute the package to executors through shared storage, once per application.

    Skipped if the package was imported from an archive, since ``--py-files`` has already
    distributed it.
    """
    sc = spark.sparkContext
    with _ship_lock:
        if sc in _shipped_contexts or not _PACKAGE_DIR.is_dir():
            return
        staging_dir = ScratchFolder(spark, get_checkpoint_dir(spark))
        package_zip = staging_dir / "ordermill-tasks.zip"
        package_zip.create_bytes(_zip_package())
        staging_dir.remove_at_exit()
        sc.addPyFile(str(package_zip))
        _shipped_contexts.add(sc)


def map_batches(
    df: DataFrame,
    func: Callable[[RecordBatches], RecordBatches],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, first making this package importable on executors."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def _zip_package() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.write(module, module.relative_to(_PACKAGE_DIR.parent))
    return buffer.getvalue()

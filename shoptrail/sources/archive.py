"""Ship this package as a zip archive to executors that do not have it installed."""

import importlib.util
import io
import uuid
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession
from pyspark.sql.functions import udf

from shoptrail.sources import files
from shoptrail.sources.scratch import create_app_scratch_dir

_PACKAGE_DIR = Path(__file__).parents[1]

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def _is_importable_on_executors(spark: SparkSession, package: str) -> bool:
    is_importable_udf = udf(
        lambda: importlib.util.find_spec(package) is not None, "boolean"
    )
    return spark.range(1, numPartitions=1).select(is_importable_udf()).first()[0]


def ship_library(spark: SparkSession) -> None:
    """Ensure that Python workers can import this package, shipping it at most once per application."""
    sc = spark.sparkContext
    if sc not in _shipped_contexts and not _is_importable_on_executors(
        spark, _PACKAGE_DIR.name
    ):
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module_path in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.writestr(
                    module_path.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    module_path.read_bytes(),
                )
        zip_path = f"{create_app_scratch_dir(spark, 'code')}/{_PACKAGE_DIR.name}-{uuid.uuid4().hex}.zip"
        files.write_bytes(spark, zip_path, buffer.getvalue())
        sc.addPyFile(files.qualify_path(spark, zip_path))
    _shipped_contexts.add(sc)

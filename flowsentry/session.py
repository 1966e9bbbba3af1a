"""Create a Spark session and make this package importable on its executors."""

import io
import zipfile
from collections.abc import Mapping
from pathlib import Path
from uuid import uuid4
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from flowsentry.sources import files
from flowsentry.sources.scratch import create_scratch_folder

_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # If a JSON object has duplicate keys, keep the last value.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Recording the Python call site of every expression takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session; ``master`` defaults to the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("flowsentry")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_SPARK_CONF, **(settings or {})}).getOrCreate()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per context, so it need not be installed there."""
    if spark.sparkContext in _contexts_with_package:
        return
    package_dir = Path(__file__).parent
    if (
        package_dir.is_dir()
    ):  # Otherwise it was imported from an archive passed to --py-files.
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        zip_path = f"{create_scratch_folder(spark, 'code')}/{package_dir.name}-{uuid4().hex}.zip"
        files.create(spark, zip_path, buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path)
    _contexts_with_package.add(spark.sparkContext)

"""Helpers for running this package's Python code on executors."""

from __future__ import annotations

import io
import os
import zipfile
from collections.abc import Callable
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.types import StructType

import namesieve
from namesieve.session import is_local, new_scratch_path
from namesieve.sources.folders import write_bytes

_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to the executors and set a small Arrow batch size if none is configured.

    Arrays built from a batch of text use roughly 20 times its size in memory outside the JVM heap.
    """
    _ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_KEY, "2m")


def per_group(
    step: Callable, schema: StructType | str, *grouped: GroupedData
) -> DataFrame:
    """Run ``step`` with ``applyInArrow`` on one grouped input or two cogrouped inputs.

    ``step`` is wrapped because Spark would count a bound method's ``self`` as a parameter and pass
    the grouping key as an extra argument.
    """
    if len(grouped) == 2:
        return (
            grouped[0]
            .cogroup(grouped[1])
            .applyInArrow(lambda left, right: step(left, right), schema)
        )

    def apply(group: pa.Table) -> pa.Table:
        return step(group)

    return grouped[0].applyInArrow(apply, schema)


@cache
def _ship_library(spark: SparkSession) -> None:
    package_dir = Path(namesieve.__file__).parent
    environment = spark.sparkContext.environment
    if is_local(spark):
        python_paths = str(package_dir.parent), environment.get("PYTHONPATH")
        environment["PYTHONPATH"] = os.pathsep.join(filter(None, python_paths))
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    zip_path = new_scratch_path(spark, "namesieve") + ".zip"
    spark.sparkContext.addPyFile(write_bytes(spark, zip_path, buffer.getvalue()))

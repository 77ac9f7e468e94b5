"""Helpers to run the operators of this package as Spark jobs."""

from __future__ import annotations

import pathlib
import tempfile
import zipfile

from pyspark.sql import DataFrame, SparkSession

from registrum.operators import store

_SHIPPED: set[str] = set()


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a Parquet table that later steps read instead of computing it again.

    It lies in the folder that ``spark.checkpoint.dir`` names, so a lost executor
    costs no earlier step, and Spark knows its size when it plans joins.
    """
    path = store.new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_batches(df: DataFrame, function, schema) -> DataFrame:
    """``df.mapInArrow`` with this package importable in the tasks, installed there or not."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def spare_name(df: DataFrame, name: str) -> str:
    """``name`` with as many underscores in front as it takes to differ from the columns of ``df``."""
    taken = {c.lower() for c in df.columns}
    name = f"_{name}"
    while name in taken:
        name = f"_{name}"
    return name


def ship_package(spark: SparkSession) -> None:
    """Send the package's code to the executors, once per application."""
    package = pathlib.Path(__file__).resolve().parent.parent
    if spark.sparkContext.applicationId in _SHIPPED or not package.is_dir():
        return
    archive = pathlib.Path(tempfile.mkdtemp(prefix="registrum-code-")) / "registrum_code.zip"
    with zipfile.ZipFile(archive, "w") as out:
        for file in sorted(package.rglob("*.py")):
            out.write(file, file.relative_to(package.parent))
    spark.sparkContext.addPyFile(str(archive))
    _SHIPPED.add(spark.sparkContext.applicationId)

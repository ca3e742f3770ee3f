"""Files in the folder that all machines share, written and read through their own file system."""

from __future__ import annotations

import io
import uuid
import zipfile
from pathlib import Path

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

import panelcheck
from panelcheck.session import shared_dir


def run_folder(spark: SparkSession, job: str) -> str:
    """A URI for one run's files below the shared folder."""
    root = shared_dir(spark)
    root = root if "://" in root or root.startswith("file:") else f"file://{root}"
    return f"{root}/{job}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written to the shared folder and read from there, so that later plans begin with them."""
    folder = run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def open_uri(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri("file://" + uri.removeprefix("file:") if uri.startswith("file:/") and not uri.startswith("file://") else uri)


def share(spark: SparkSession, name: str, data: bytes) -> str:
    """Gives a file to every executor, also to those that start later; workers find it with SparkFiles.get."""
    folder = run_folder(spark, "files")
    system, path = open_uri(folder)
    system.create_dir(path)
    with system.open_output_stream(f"{path}/{name}") as f:
        f.write(data)
    spark.sparkContext.addFile(f"{folder}/{name}")
    return name


def ship_package(spark: SparkSession) -> None:
    """Makes this package importable on every executor, once per application."""
    context = spark.sparkContext
    if getattr(context, "_panelcheck_shipped", False):
        return
    root = Path(panelcheck.__file__).parent
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as z:
        for path in sorted(root.rglob("*.py")):
            z.write(path, f"{root.name}/{path.relative_to(root)}")
    folder = run_folder(spark, "code")
    system, path = open_uri(folder)
    system.create_dir(path)
    with system.open_output_stream(f"{path}/panelcheck.zip") as f:
        f.write(data.getvalue())
    context.addPyFile(f"{folder}/panelcheck.zip")
    context._panelcheck_shipped = True

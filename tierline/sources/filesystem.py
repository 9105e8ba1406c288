"""Small file operations on the cluster's (Hadoop-compatible) file system.

Used for table metadata: existence checks and the tiny history entries of
versioned tables. Row data always goes through Spark's readers and writers.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def file_system(spark: SparkSession, path: str):
    """The Hadoop FileSystem serving ``path`` and the path object itself."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = file_system(spark, path)
    return bool(fs.isFile(hpath))


def folder_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = file_system(spark, path)
    return bool(fs.exists(hpath))


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete ``path`` with all it holds; nothing happens if it is gone already."""
    fs, hpath = file_system(spark, path)
    fs.delete(hpath, True)


def list_files(spark: SparkSession, folder: str, suffix: str) -> list[str]:
    """Paths of the files in ``folder`` ending in ``suffix`` (hidden files skipped)."""
    fs, hpath = file_system(spark, folder)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name.endswith(suffix) and not name.startswith((".", "_")):
            out.append(status.getPath().toString())
    return out


def read_text(spark: SparkSession, path: str) -> str:
    fs, hpath = file_system(spark, path)
    stream = fs.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create ``path`` holding ``text``; fails if the file already exists.

    The text is written under a hidden name first, so a stop in between leaves
    no file, or a whole one, under the final name.
    """
    fs, hpath = file_system(spark, path)
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    hidden = jvm.org.apache.hadoop.fs.Path(hpath.getParent(), f".{uuid.uuid4().hex}-{hpath.getName()}")
    out = fs.create(hidden, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    # No option to overwrite is given, so an existing file makes the rename fail.
    context.rename(hidden, hpath, gateway.new_array(getattr(jvm, "org.apache.hadoop.fs.Options$Rename"), 0))

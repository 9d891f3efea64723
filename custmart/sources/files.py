"""File-system queries through Hadoop's FileSystem, so any Hadoop URI works."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _path(spark: SparkSession, location: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, location: str) -> bool:
    path, fs = _path(spark, location)
    return bool(fs.exists(path))


def modified_millis(spark: SparkSession, location: str) -> int | None:
    """Modification time of a file, or None when it does not exist."""
    path, fs = _path(spark, location)
    if not fs.exists(path):
        return None
    return int(fs.getFileStatus(path).getModificationTime())


def names(spark: SparkSession, folder: str) -> list[str]:
    """Names of what lies in ``folder``; none if it does not exist."""
    path, fs = _path(spark, folder)
    return [status.getPath().getName() for status in fs.listStatus(path)] if fs.exists(path) else []


def parquet_columns(spark: SparkSession, uri: str) -> set[str]:
    """Top-level column names of one Parquet file, read from its footer."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri))
    source = jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(
        path, spark.sparkContext._jsc.hadoopConfiguration())
    reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(source)
    try:
        schema = reader.getFileMetaData().getSchema()
        return {schema.getFieldName(i) for i in range(schema.getFieldCount())}
    finally:
        reader.close()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Create or replace a small text file."""
    path, fs = _path(spark, location)
    stream = fs.create(path, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def read_text(spark: SparkSession, location: str) -> str | None:
    path, fs = _path(spark, location)
    if not fs.exists(path):
        return None
    stream = fs.open(path)
    try:
        return str(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()

"""File access helpers for any Hadoop file system configured in Spark."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    file_system, path = hadoop_path(spark, location)
    return file_system.exists(path)


def read_first_bytes(spark: SparkSession, file: str, max_bytes: int) -> bytes:
    """Read up to ``max_bytes`` from the start of a file, decompressing based on its extension."""
    file_system, path = hadoop_path(spark, file)
    codec_factory = getattr(
        spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )
    codec = codec_factory(file_system.getConf()).getCodec(path)
    stream = file_system.open(path)
    try:
        stream = codec.createInputStream(stream) if codec else stream
        return bytes(stream.readNBytes(max_bytes))
    finally:
        stream.close()

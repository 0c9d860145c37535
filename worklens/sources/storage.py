"""File-system helpers on the cluster's own (Hadoop) file system.

Paths may be local, HDFS, or object-store URIs; every call goes through the
Hadoop FileSystem the session is configured with, so the same code runs on
a laptop and on a cluster.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this job created earlier in the same run (staging data)."""
    fs, hpath = _fs_and_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Replace a small text file by a new one that is written in full first.

    After a stop in between, the old text or the new one (beside it, under its
    own name with ``.new``) is whole; ``read_text`` finds either.
    """
    fs, hpath = _fs_and_path(spark, path)
    _, new = _fs_and_path(spark, f"{path}.new")
    out = fs.create(new, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(hpath):
        fs.delete(hpath, False)
    if not fs.rename(new, hpath):
        raise OSError(f"could not put {path}.new in place of {path}")


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        _, hpath = _fs_and_path(spark, f"{path}.new")
        if not fs.exists(hpath):
            return None
    stream = fs.open(hpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()

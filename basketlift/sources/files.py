"""Small-file I/O and directory listings through the Hadoop FileSystem API, which Spark also writes with."""

from __future__ import annotations

import re
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from basketlift.errors import InputError


def join_path(base_path: str, *names: str) -> str:
    """Append path components to a base path, which may be a URI."""
    return "/".join([str(base_path).rstrip("/"), *names])


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def split_path(spark: SparkSession, path: str) -> tuple[str, str]:
    """Split a path into its parent directory and base name."""
    _, hadoop_path = get_fs_and_path(spark, qualify_path(spark, path))
    if hadoop_path.isRoot():
        raise InputError(
            f"{path} is the top of its file system; name a folder within it"
        )
    return hadoop_path.getParent().toString(), hadoop_path.getName()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def last_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the lexicographically last path that matches a glob pattern, or None if there is no match."""
    fs, hadoop_path = get_fs_and_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[-1].getPath().toString() if matches else None


def input_files(table: DataFrame) -> DataFrame:
    """Return a DataFrame with the `path` of each input file. The list is parallelized in the JVM, bypassing Python."""
    spark = table.sparkSession
    jvm = table.sparkSession._jvm
    paths = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        table._jdf.inputFiles()
    )
    n_partitions = spark.sparkContext.defaultParallelism
    paths_rdd = spark._jsc.sc().parallelize(
        paths, n_partitions, jvm.scala.reflect.ClassTag.AnyRef()
    )
    paths_ds = spark._jsparkSession.createDataset(
        paths_rdd, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(paths_ds.toDF(), spark).toDF("path")


def get_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint of size, file count and modification time, which changes when the content is replaced."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    mtime = fs.getFileStatus(hadoop_path).getModificationTime()
    return f"{path}: {summary.getLength()} bytes in {summary.getFileCount()} files, modified {mtime}"


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, overwriting any existing file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small file. The path must not already exist."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    write_text(spark, temp_path, text)
    move(spark, temp_path, path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. The target must not already exist."""
    fs, target_path = get_fs_and_path(spark, target)
    if not fs.exists(target_path.getParent()):
        fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        get_fs_and_path(spark, source)[1], target_path
    ):
        raise FileExistsError(
            f"could not create {target}; is another job writing to the same folder?"
        )


def replace_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or replace a small file by renaming a temporary file, so that a failed write keeps the old content."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    hadoop = spark._jvm.org.apache.hadoop.fs
    write_text(spark, temp_path, text)
    fs, hadoop_path = get_fs_and_path(spark, path)
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    file_context = hadoop.FileContext.getFileContext(
        fs.getUri(), spark._jsc.hadoopConfiguration()
    )
    file_context.rename(get_fs_and_path(spark, temp_path)[1], hadoop_path, options)


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path

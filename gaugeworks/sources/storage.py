"""File system operations that Spark's readers and writers don't provide.

They use Hadoop's `FileSystem`, so they work with any storage the session is configured for.
"""

import re
import uuid
from collections.abc import Callable
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.session import create_report_df


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a single file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI that resolves the same way on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they don't exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a small directory, or an empty list if it doesn't exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    return sorted(
        path.rpartition("/")[2] for path in _java_array_to_strings(spark, paths)
    )


def require_replaceable(spark: SparkSession, path: str, own_names: str) -> None:
    """Raise `FileExistsError` unless every entry in `path` matches the regex `own_names`.

    Spark's overwrite mode clears the whole directory, so a mistyped path could otherwise delete unrelated data.
    """
    for name in list_names(spark, path):
        if not re.fullmatch(own_names, name):
            raise FileExistsError(
                f"not replacing {path}: {name} isn't from an earlier run of this job"
            )


def count_input_files(df: DataFrame) -> int:
    """Count the input files of `df` without fetching their names."""
    return len(df._jdf.inputFiles())


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the `uri` of every input file of `df`, including empty files. The names stay in the JVM."""
    spark, jvm = df.sparkSession, df.sparkSession._jvm
    uris = jvm.scala.Predef.genericWrapArray(df._jdf.inputFiles()).toList()
    string_encoder = jvm.org.apache.spark.sql.Encoders.STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris, string_encoder).toDF(), spark
    ).toDF("uri")


def glob_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Return the `path` of each glob match, including hidden files that Spark skips. For small listings only."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.globStatus(hadoop_path)
    )
    return create_report_df(
        spark, [(path,) for path in _java_array_to_strings(spark, paths)], "path string"
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file as UTF-8 text."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write `text` as UTF-8 using `write_bytes`."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def rename(spark: SparkSession, draft: str, path: str) -> None:
    """Rename a staged file or directory to its final path."""
    fs, target_path = _resolve_hadoop_path(spark, path)
    if not fs.rename(_resolve_hadoop_path(spark, draft)[1], target_path):
        raise OSError(f"could not publish {draft} as {path}")


def publish_folder(
    spark: SparkSession, parent: str, name: str, write: Callable[[str], None]
) -> bool:
    """Publish the output of `write` as `parent/name` exactly once. Return False if it already exists.

    Output goes to a staging directory that Spark's readers skip and is then renamed, so they never
    see a partial write, and retrying after a crash is safe. This requires a file system with
    atomic directory renames, such as HDFS or a POSIX file system.
    """
    if exists(spark, f"{parent}/{name}"):
        return False
    staging_path = f"{parent}/_drafts/{uuid.uuid4().hex}"
    write(staging_path)
    rename(spark, staging_path, f"{parent}/{name}")
    return True


def _resolve_hadoop_path(spark: SparkSession, path: str):
    # Looking up the fully qualified class name takes one JVM call instead of one per package.
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _java_array_to_strings(spark: SparkSession, java_array) -> list[str]:
    """Convert a Java array to strings, fetching them in one JVM call instead of one per element."""
    joined = spark._jvm.scala.Predef.genericWrapArray(java_array).mkString("\n")
    return joined.split("\n") if joined else []

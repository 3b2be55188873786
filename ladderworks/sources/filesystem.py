"""File and path operations missing from the DataFrame API. Works with any Hadoop-compatible file system."""

from contextlib import closing

from pyspark.sql import DataFrame, SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def settings(spark: SparkSession, prefix: str) -> dict[str, str]:
    """Return the session's Hadoop settings that start with `prefix`, with the prefix stripped from the keys."""
    return dict(
        spark._jsparkSession.sessionState().newHadoopConf().getPropsWithPrefix(prefix)
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, without scheme or host."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def qualified_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which includes scheme and host and is independent of the working directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path as a percent-encoded URI."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the `uri` of every input file of `df`, including empty files. The listing stays in the JVM."""
    spark, jvm = df.sparkSession, df.sparkSession._jvm
    uris = jvm.scala.Predef.genericWrapArray(df._jdf.inputFiles()).toSeq()
    uri_dataset = spark._jsparkSession.createDataset(
        uris, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(uri_dataset.toDF(), spark).toDF("uri")


def list_child_names(
    spark: SparkSession, directory: str, pattern: str = "*"
) -> list[str]:
    """Return the names of direct children matching a glob pattern, or an empty list if the directory is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    return [
        status.getPath().getName() for status in fs.listStatus(hadoop_path, glob_filter)
    ]


def get_file_sizes(
    spark: SparkSession, directory: str, pattern: str = "*"
) -> dict[str, int]:
    """Map file names to sizes in bytes for the files directly in `directory` that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    return {
        status.getPath().getName(): status.getLen()
        for status in fs.listStatus(hadoop_path, glob_filter)
    }


def move(spark: SparkSession, path: str, target: str) -> None:
    """Move a file within its file system. The target path must not already exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.rename(
        hadoop_path, getattr(spark._jvm, "org.apache.hadoop.fs.Path")(target)
    ):
        raise OSError(f"Could not move {path} to {target}")


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Return the contents of a small file, or empty bytes if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return b""
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Create or overwrite a small file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(data)

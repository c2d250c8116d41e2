"""Inspect directories on any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def is_committed(spark: SparkSession, table_path: str) -> bool:
    """Return whether the path has the ``_SUCCESS`` marker of a completed Spark write."""
    fs, marker_path = _get_filesystem_and_path(spark, f"{table_path}/_SUCCESS")
    return fs.exists(marker_path)


def list_hidden_entries(spark: SparkSession, pattern: str) -> list[str]:
    """Recursively list the URIs of files and directories that Spark's readers skip by name.

    Empty files, such as ``_SUCCESS`` markers, are excluded.
    """

    def glob_statuses(glob: str) -> list:
        fs, hadoop_path = _get_filesystem_and_path(spark, glob)
        return fs.globStatus(hadoop_path) or []

    hidden = []
    while len(glob_statuses(f"{pattern}/*")):
        hidden += [
            *glob_statuses(f"{pattern}/[_.]*"),
            *glob_statuses(f"{pattern}/[!_.]*._COPYING_"),
        ]
        pattern += "/[!_.]*"
    return [
        s.getPath().toUri().toString() for s in hidden if s.isDirectory() or s.getLen()
    ]


def list_entries(spark: SparkSession, directory: str) -> list[str]:
    """Return the names of a directory's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]

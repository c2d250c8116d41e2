"""Write predictions as CSV."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwatch.runtime import get_target_parallelism

# Standard quoting with doubled quotes, and no trimming or conversion that could alter a value.
_LOSSLESS_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# On a local mount, Hadoop writes a hidden checksum file for every output file, and file creation
# dominates the cost of writing small files. These options do not affect other file systems.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}

RECORDS_PER_PART = 1_000_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame as UTF-8 CSV files with a header, overwriting any existing export."""
    df.write.options(**_LOSSLESS_CSV_OPTIONS).csv(path, mode="overwrite")


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV export. All values round-trip, except that empty strings become null."""
    reader = spark.read.options(
        **_LOSSLESS_CSV_OPTIONS, multiLine=True, mode="FAILFAST"
    )
    return reader.csv(path, schema=schema)


def write_annotated_files(
    files_df: DataFrame,
    scored_df: DataFrame,
    score_columns: Sequence[str],
    output_dir: str,
    records_per_part: int = RECORDS_PER_PART,
) -> None:
    """Write each uploaded file to ``output_dir/file_id=<id>`` with scores and predictions appended.

    ``files_df`` provides each file's ``header_line`` and ``scored_df`` each raw ``record``. A file
    with more than ``records_per_part`` records is split across tasks, with a header in each part.
    """
    num_partitions = get_target_parallelism(scored_df.sparkSession)

    def get_partition_id(row_no_expr: str) -> Column:
        part_index = f"({row_no_expr} - 1) div {records_per_part}"
        return F.expr(
            f"int(pmod(hash(file_id) + {part_index}, {num_partitions})) AS task"
        )

    score_strings = (
        F.col(name).cast("decimal(5, 4)").cast("string") for name in score_columns
    )
    line = F.array_join(
        F.array("record", *score_strings, "prediction"), ",", null_replacement=""
    )
    records_df = scored_df.select(
        "file_id", get_partition_id("row_no"), "row_no", line.alias("line")
    )
    parts_df = (
        records_df.select("file_id", "task")
        .union(files_df.select("file_id", get_partition_id("1L")))
        .distinct()
    )
    headers_df = parts_df.join(files_df, "file_id").select(
        "file_id",
        "task",
        F.lit(0),
        F.concat_ws(",", "header_line", F.lit([*score_columns, "Prediction"])),
    )
    (
        records_df.union(headers_df)
        .repartitionById(num_partitions, "task")
        .sortWithinPartitions("file_id", "row_no")
        .select("file_id", "line")
        .write.option("partitionOverwriteMode", "static")
        .options(**_NO_CHECKSUM_OPTIONS)
        .partitionBy("file_id")
        .mode("overwrite")
        .text(output_dir)
    )

"""Split CSV files from a table or a folder into chunks of bounded size."""

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.columns import quote_identifier
from tillwatch.operators.fences import with_column_evaluated_once
from tillwatch.operators.lookup import LookupTable
from tillwatch.operators.ordering import with_running_sums
from tillwatch.runtime import (
    checkpoint,
    create_local_dataframe,
    get_target_parallelism,
    repartition_for_parallelism,
)
from tillwatch.sources.csv_files.text import (
    count_quotes,
    split_records,
    strip_byte_order_mark,
)
from tillwatch.sources.folders import list_hidden_entries

RECORDS_PER_CHUNK = 1024
LONG_FILE_BYTES = 1 << 18
MAX_LINES_IN_QUOTES = 10_000

HIDDEN_FILE_MESSAGE = "the name marks it as hidden or unfinished"
UNCLOSED_QUOTE_MESSAGE = f"a quote is not closed within {MAX_LINES_IN_QUOTES:,} lines"

_MAX_BROADCAST_HEADERS = 50_000
_SCHEME_AND_HOST = r"^[^/:]+:(//[^/]*)?"


def read_chunks(
    spark: SparkSession, source: DataFrame | str, threshold: float | None = None
) -> DataFrame:
    """Read chunks from a table of CSV text or a folder of CSV files.

    ``threshold`` is the default for files that do not specify their own.
    """
    if isinstance(source, str):
        return read_chunks_from_folder(spark, source, threshold)
    effective_threshold = F.coalesce("threshold", F.lit(threshold))
    return read_chunks_from_table(source.withColumn("threshold", effective_threshold))


def read_chunks_from_table(
    files_df: DataFrame, records_per_piece: int = RECORDS_PER_CHUNK
) -> DataFrame:
    """Read chunks from a table that stores whole files in ``csv_text``.

    A small file becomes a single chunk and is repartitioned only if parallelism is low. Large
    files are split and shuffled to avoid straggler tasks.
    """
    lines = split_records(strip_byte_order_mark(F.coalesce("csv_text", F.lit(""))))
    is_large = F.zeroifnull(F.octet_length("csv_text")) > LONG_FILE_BYTES

    def to_whole_file_chunks(df: DataFrame) -> DataFrame:
        return with_column_evaluated_once(df, "lines", lines).selectExpr(
            *(
                quote_identifier(column)
                for column in files_df.columns
                if column != "csv_text"
            ),
            "string(NULL) AS problem",
            "get(lines, 0) AS header_line",
            "greatest(size(lines) - 1L, 0L) AS n_records",
            "1L AS first_row_no",
            "slice(lines, 2, size(lines)) AS records",
        )

    large_file_chunks_df = to_whole_file_chunks(files_df.where(is_large)).selectExpr(
        "* EXCEPT (first_row_no, records)",
        f"inline(transform(sequence(1L, greatest(n_records, 1L), {records_per_piece}), start ->"
        f" (start AS first_row_no, slice(records, int(start), {records_per_piece}) AS records)))",
    )
    return to_whole_file_chunks(
        repartition_for_parallelism(files_df.where(~is_large), "file_id")
    ).union(
        large_file_chunks_df.repartition(
            get_target_parallelism(files_df.sparkSession), "file_id", "first_row_no"
        )
    )


def read_chunks_from_folder(
    spark: SparkSession,
    folder: str,
    threshold: float | None = None,
    records_per_piece: int = RECORDS_PER_CHUNK,
) -> DataFrame:
    """Read chunks from a folder recursively, numbering the files from 1 in path order.

    Files may be of any size. An unreadable file gets a ``problem`` and does not fail the job.
    """
    files_df, lines_df = _read_files_and_lines(spark, folder)
    lines_df = _with_record_start_flags(lines_df)
    quote_status_df = checkpoint(_detect_unclosed_quotes(lines_df))
    valid_lines_df = LookupTable(
        quote_status_df.where("unclosed IS NULL"), ["file_id"]
    ).attach(lines_df, "line")
    chunks_df = checkpoint(_group_lines_into_chunks(valid_lines_df, records_per_piece))

    sizes_df = chunks_df.selectExpr(
        "file_id", "run", "run div 100000 AS chunk", "size(lines) AS size"
    )
    end_offsets_df = with_running_sums(
        sizes_df, ["file_id"], "chunk", "run", {"through": "size"}
    )
    records_df = (
        end_offsets_df.selectExpr("file_id", "run", "through - size AS start")
        .join(chunks_df, ["file_id", "run"])
        .selectExpr(
            "file_id",
            "greatest(start, 1L) AS first_row_no",
            "slice(lines, if(start = 0, 2, 1), size(lines)) AS records",
        )
        .where("size(records) > 0")
    )
    headers_df = chunks_df.groupBy("file_id").agg(
        F.expr("min_by(lines[0], run) AS header_line"),
        F.expr("sum(size(lines)) - 1 AS n_records"),
    )
    files_df = (
        files_df.withColumn("threshold", F.lit(threshold).cast("double"))
        .join(headers_df, "file_id", "left")
        .join(quote_status_df, "file_id", "left")
        .withColumn("problem", F.coalesce("problem", "unclosed"))
        .drop("unclosed")
        .fillna(0, "n_records")
    )
    empty_chunks_df = files_df.where("n_records = 0").selectExpr(
        "file_id", "1L", "array()"
    )
    file_lookup = LookupTable(
        files_df, ["file_id"], broadcast_rows=_MAX_BROADCAST_HEADERS
    )
    return file_lookup.attach(
        records_df.union(empty_chunks_df), spread_by="first_row_no"
    )


def _read_files_and_lines(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Return the files and their lines. Sorting by ``block`` and ``line`` gives the line order."""
    text_df = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
    hidden_file_problems = dict.fromkeys(
        list_hidden_entries(spark, folder), HIDDEN_FILE_MESSAGE
    )
    problem_by_path = {
        re.sub(_SCHEME_AND_HOST, "", uri): problem
        for uri, problem in (
            hidden_file_problems | dict.fromkeys(text_df.inputFiles())
        ).items()
    }
    files_df = create_local_dataframe(
        spark,
        (
            (file_id, unquote(path.rpartition("/")[2]), path, problem_by_path[path])
            for file_id, path in enumerate(
                sorted(problem_by_path, key=unquote), start=1
            )
        ),
        "file_id bigint, file_name string, path string, problem string",
    )
    lines_df = text_df.select(
        "value",
        F.regexp_replace("_metadata.file_path", _SCHEME_AND_HOST, "").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
    )
    keyed_lines_df = LookupTable(files_df.select("path", "file_id"), ["path"]).attach(
        lines_df, spread_by="line"
    )
    return files_df.drop("path"), keyed_lines_df.drop("path")


def _with_running_count(lines_df: DataFrame, column: str) -> DataFrame:
    return with_running_sums(
        lines_df, ["file_id"], "block", "line", {f"{column}_so_far": column}
    )


def _with_record_start_flags(lines_df: DataFrame) -> DataFrame:
    """Add ``openers``: 1 if the line starts a record, 0 if it continues a quoted field.

    Different tasks read the blocks of a file, so the flag is derived from a running count of the
    quotes before the line.
    """
    lines_df = checkpoint(lines_df.withColumn("quotes", count_quotes(F.col("value"))))
    starts_record = F.expr("1 - (quotes_so_far - quotes) % 2")
    return checkpoint(
        _with_running_count(lines_df, "quotes").withColumn("openers", starts_record)
    )


def _group_lines_into_chunks(lines_df: DataFrame, records_per_chunk: int) -> DataFrame:
    """Group each file's lines into chunks, keyed by ``run``, without splitting a quoted field."""
    chunks_df = (
        _with_running_count(lines_df, "openers")
        .groupBy("file_id", F.expr(f"openers_so_far div {records_per_chunk} AS run"))
        .agg(F.collect_list(F.struct("block", "line", "value")).alias("lines"))
    )
    chunk_text = F.expr(r"concat(array_join(sort_array(lines).value, '\n'), '\n')")
    return with_column_evaluated_once(
        chunks_df, "lines", split_records(chunk_text)
    ).where("size(lines) > 0")


def _detect_unclosed_quotes(lines_df: DataFrame) -> DataFrame:
    """Flag files in which an unclosed quote would merge entire blocks into a single record."""
    has_unclosed_quote = (F.sum("openers") == 0) & (F.count("*") > MAX_LINES_IN_QUOTES)
    return (
        lines_df.groupBy("file_id", "block")
        .agg(has_unclosed_quote.alias("swallowed"))
        .groupBy("file_id")
        .agg(F.when(F.bool_or("swallowed"), UNCLOSED_QUOTE_MESSAGE).alias("unclosed"))
    )

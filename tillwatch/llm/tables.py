"""Read corpus tables, pass their columns through operators, and materialize intermediate results."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.operators.lookup import salted_join
from tillwatch.runtime import new_work_dir, repartition_for_parallelism

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

_BITMAP_WORDS = 1 << 20

# A corpus row can represent a long text, so keys are salted at a far lower row count than for payments.
skew_join = partial(salted_join, rows_per_salt=128)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return repartition_for_parallelism(docs.select(*DOCUMENT_COLUMNS), "doc_id")


def wrap_in_row_struct(docs: DataFrame, output_cols: Iterable[str]) -> DataFrame:
    """Wrap all columns in the struct ``row`` to avoid name collisions with temporary columns.

    Columns listed in ``output_cols`` are dropped first, so ``select("row.*", *output_cols)``
    later returns the input with those columns replaced.
    """
    return docs.drop(*output_cols).select(F.struct("*").alias("row"))


def split_by_ids(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split documents into possible ``doc_id`` matches and the rest, without shuffling either.

    The ids are hashed into a fixed-size bitmap, which is broadcast and probed during the scan. The
    false positive rate rises as more ids saturate the bitmap.
    """
    word_idx = F.expr(f"pmod(shiftright(xxhash64(doc_id), 6), {_BITMAP_WORDS})")
    bit_mask = F.expr("shiftleft(1L, int(xxhash64(doc_id) & 63))")
    bitmap = F.broadcast(
        ids.groupBy(word_idx.alias("_word")).agg(F.bit_or(bit_mask).alias("_bits"))
    )
    is_set = (word_idx == F.col("_word")) & (bit_mask.bitwiseAND(F.col("_bits")) != 0)
    return docs.join(bitmap, is_set, "semi"), docs.join(bitmap, is_set, "anti")


def semi_join_by_id(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Semi-join on ``doc_id``, pre-filtering so that few non-matching documents are shuffled."""
    candidates, _ = split_by_ids(docs, ids)
    return candidates.join(ids.distinct().hint("merge"), "doc_id", "semi")


def materialize_to_parquet(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a Parquet table in the shared work directory and read it back.

    Unlike a checkpoint, the table supports column pruning and has accurate size statistics.
    """
    path = new_work_dir(rows.sparkSession, label)
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)

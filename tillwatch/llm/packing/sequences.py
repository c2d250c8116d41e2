"""Assign each piece a position in a sequence by joining packing slots to piece ranks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.llm.packing.patterns import SlotAssignment, shortest_pack_first
from tillwatch.llm.packing.tokens import ID_TYPE, SEQUENCE_LENGTH, cut_pieces
from tillwatch.llm.tables import wrap_in_row_struct, materialize_to_parquet
from tillwatch.operators.lookup import LookupTable
from tillwatch.runtime import (
    collect_bounded,
    create_local_dataframe,
    get_target_parallelism,
)

_POSITION_COLUMNS = ("sequence_id", "offset")
_SALTS_PER_TASK = 4


def pack_documents(
    docs: DataFrame, tokenizer_path: str | None = None, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize documents into pieces and assign positions. See :func:`cut_pieces` for edge cases."""
    return place_pieces(cut_pieces(docs, tokenizer_path, capacity), capacity)


def place_pieces(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``doc_id``, ``start`` and ``length``.

    Sequence ids and offsets both start at 0 and leave no gaps. Only the length histogram is
    collected to the driver. Positions do not depend on input partitioning, except that pieces equal
    in all three columns may swap positions. Empty input gives empty output.
    """
    rows = wrap_in_row_struct(
        materialize_to_parquet(pieces, "pieces"), _POSITION_COLUMNS
    ).withColumn("length", F.col("row.length"))
    length_counts = collect_bounded(
        rows.groupBy("length").count(), capacity, "The length histogram"
    )
    histogram = dict(zip(*length_counts.to_pydict().values(), strict=True))
    if not all(length in range(1, capacity + 1) for length in histogram):
        raise ValueError(f"Pieces must be from 1 to {capacity} tokens long.")

    slots = create_local_dataframe(
        pieces.sparkSession,
        shortest_pack_first(histogram, capacity),
        ", ".join(f"{name} long" for name in SlotAssignment._fields),
    )
    index_in_slot = F.col("rank") - F.col("first_rank")
    return (
        _rank_within_length(rows, histogram)
        .join(F.broadcast(slots), "length")
        .where((index_in_slot >= 0) & (index_in_slot < F.col("count")))
        .select(
            "row.*",
            (F.col("first_sequence") + index_in_slot).alias("sequence_id"),
            "offset",
        )
    )


def _rank_within_length(rows: DataFrame, histogram: dict[int, int]) -> DataFrame:
    """Rank the pieces of each length from 0, salting frequent lengths to avoid skew."""
    spark = rows.sparkSession
    rows_per_salt = (
        sum(histogram.values()) // (_SALTS_PER_TASK * get_target_parallelism(spark)) + 1
    )
    salt_counts = create_local_dataframe(
        spark,
        ((length, count // rows_per_salt + 1) for length, count in histogram.items()),
        "length long, n_stripes long",
    )
    # Each salt (stripe) is a contiguous hash range, so ranks do not depend on the number of salts.
    piece_hash = F.shiftrightunsigned(F.xxhash64("row.doc_id", "row.start"), 32)
    salted = rows.join(F.broadcast(salt_counts), "length").select(
        "row",
        "length",
        F.shiftright(piece_hash * F.col("n_stripes"), 32).alias("stripe"),
    )
    salted_keys = ["length", "stripe"]
    cumulative_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("stripe")
    )
    rank_offsets = (
        salted.groupBy(salted_keys)
        .count()
        .select(*salted_keys, (cumulative_count - F.col("count")).alias("earlier"))
    )
    salt_window = Window.partitionBy(salted_keys).orderBy(
        piece_hash, "row.doc_id", "row.start"
    )
    numbered = salted.withColumn("number", F.row_number().over(salt_window) - 1)
    return (
        LookupTable(rank_offsets, salted_keys)
        .attach(numbered, spread_by="number")
        .select("row", "length", (F.col("earlier") + F.col("number")).alias("rank"))
    )


def assemble_sequences(
    placed_pieces: DataFrame, capacity: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with ``n_tokens``, ``doc_ids``, ``offsets`` and token ``ids``.

    The ids are padded to ``capacity`` unless the token count is a power of two, since those
    sequences can be batched with others of the same length without padding.
    """
    pieces = F.col("pieces")
    n_tokens = F.col("n_tokens")
    n_padding = (
        F.when(F.bit_count(n_tokens) == 1, 0).otherwise(capacity - n_tokens).cast("int")
    )
    pad_hex = F.lit(pad_id.to_bytes(ID_TYPE.itemsize, "little").hex())
    ids = F.aggregate(
        pieces.ids, F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return (
        placed_pieces.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
                "pieces"
            ),
        )
        .select(
            "sequence_id",
            "n_tokens",
            pieces.doc_id.alias("doc_ids"),
            pieces.offset.alias("offsets"),
            F.concat(ids, F.unhex(F.repeat(pad_hex, n_padding))).alias("ids"),
        )
    )

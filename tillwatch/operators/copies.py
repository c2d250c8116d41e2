"""Deduplicate rows that were delivered more than once, even when keys are heavily skewed."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillwatch.runtime import repartition_for_parallelism


def deduplicate_and_repartition(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per ``key``, then repartition to parallelise expensive downstream work.

    Spark drops duplicates within each partition before the shuffle, so the repartition must come
    second.
    """
    return repartition_for_parallelism(df.dropDuplicates([key]), key)


def deduplicate_stream(stream_df: DataFrame, *keys: str) -> DataFrame:
    """Keep the first row for each key in a stream, no matter how late its duplicates arrive.

    In a streaming query, Spark shuffles every duplicate to the one task that holds the key's state.
    Each Arrow batch is therefore deduplicated before the shuffle, which limits the skew caused by
    a retry storm.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "at", [np.arange(len(batch))]
            )
            first_indices = indexed_keys.group_by(
                list(keys), use_threads=False
            ).aggregate([("at", "min")])
            yield batch.take(first_indices["at_min"].to_numpy())

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        list(keys)
    )

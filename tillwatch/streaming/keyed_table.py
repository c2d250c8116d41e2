"""A Parquet table that supports upserts by key from streaming micro-batches."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.errors import TillwatchError
from tillwatch.runtime import create_local_dataframe
from tillwatch.sources.folders import list_entries, is_committed
from tillwatch.sources.tables import write_table


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read Parquet table whose upsert cost scales with the change, not the table size.

    Each micro-batch writes only the rows for its changed keys, to ``changes/<batch>``. After every
    ``compact_every`` batches, the current rows are compacted into ``snapshots/<batch>``; reads
    merge the latest snapshot with subsequent changes. Nothing is rewritten in place and only
    committed directories are read, so partially written or replayed batches are safe. Directories
    older than the latest snapshot are no longer read and can be expired.
    """

    folder: str
    schema: str
    keys: tuple[str, ...]
    compact_every: int = 20

    def read(self, spark: SparkSession, before_batch: float = math.inf) -> DataFrame:
        """Return the current rows, or the rows as of the start of micro-batch ``before_batch``."""
        snapshot_id, change_ids = self._live_batches(spark, before_batch)
        snapshot_df = create_local_dataframe(spark, [], self.schema)
        if snapshot_id >= 0:
            snapshot_df = spark.read.schema(self.schema).parquet(
                f"{self.folder}/snapshots/{snapshot_id}"
            )
        if not change_ids:
            return snapshot_df

        keys = list(self.keys)
        reader = spark.read.schema(f"{self.schema}, _cleared boolean")

        def read_changes(batch_id: int) -> DataFrame:
            batch_df = reader.parquet(f"{self.folder}/changes/{batch_id}")
            return batch_df.withColumn("_batch", F.lit(batch_id))

        changes_df = reduce(DataFrame.union, map(read_changes, change_ids))
        latest_batch_df = changes_df.groupBy(keys).agg(F.max("_batch").alias("_batch"))
        upserts_df = changes_df.where("_cleared IS NULL").join(
            latest_batch_df, [*keys, "_batch"], "left_semi"
        )
        return (
            snapshot_df.join(latest_batch_df, keys, "left_anti")
            .unionByName(upserts_df.select(snapshot_df.columns))
            .select(snapshot_df.columns)
        )

    def upsert(
        self, df: DataFrame, batch_id: int, cleared: DataFrame | None = None
    ) -> None:
        """Upsert ``df``, replacing all existing rows whose key appears in ``df`` or ``cleared``."""
        spark = df.sparkSession
        changes_path = f"{self.folder}/changes/{batch_id}"
        snapshot_id, change_ids = self._live_batches(spark)
        if batch_id < max([snapshot_id, *change_ids]):
            raise TillwatchError(
                f"{self.folder} is ahead of micro-batch {batch_id}: the stream's progress was lost"
                " or belongs to another table. Start the job with a new output folder."
            )
        if cleared is not None:
            tombstones_df = cleared.select(*self.keys, F.lit(True).alias("_cleared"))
            df = df.unionByName(tombstones_df, allowMissingColumns=True)
        if batch_id in (snapshot_id, *change_ids):
            # A replayed batch is already stored, but must still run for its state to be committed.
            df.write.format("noop").mode("append").save()
            return
        write_table(df, changes_path)
        if len(change_ids) + 1 >= self.compact_every:
            write_table(self.read(spark), f"{self.folder}/snapshots/{batch_id}")

    def _live_batches(
        self, spark: SparkSession, before_batch: float = math.inf
    ) -> tuple[int, list[int]]:
        """Return the latest snapshot's batch ID (-1 if none) and the batch IDs of later changes."""

        def iter_committed_batches(directory: str, after_batch: int) -> Iterator[int]:
            batch_ids = map(int, filter(str.isdigit, list_entries(spark, directory)))
            for batch_id in sorted(batch_ids, reverse=True):
                if after_batch < batch_id < before_batch and is_committed(
                    spark, f"{directory}/{batch_id}"
                ):
                    yield batch_id

        snapshot_id = next(iter_committed_batches(f"{self.folder}/snapshots", -1), -1)
        return snapshot_id, list(
            iter_committed_batches(f"{self.folder}/changes", snapshot_id)
        )

"""Lookup joins for keys that can be both high-cardinality and heavily skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.runtime import checkpoint, get_target_parallelism

BROADCAST_ROWS = 500_000
ROWS_PER_SALT = 1_000_000

# Any key outside the 10,000 most frequent accounts for less than 0.01% of the rows.
MAX_SALTED_KEYS = 10_000
_SALTS_PER_TASK = 4


class LookupTable:
    """A lookup table with one row per join key.

    The table is counted up front and broadcast only if it is small. Otherwise both sides are
    shuffled, and skewed keys are salted to spread their rows over several tasks.
    """

    def __init__(
        self,
        values: DataFrame,
        keys: Sequence[str],
        broadcast_rows: int = BROADCAST_ROWS,
    ):
        self._values = checkpoint(values)
        self._keys = list(keys)
        n_rows = self._values.count()
        self._is_small = n_rows <= broadcast_rows

    def attach(
        self,
        rows: DataFrame,
        spread_by: str,
        rows_per_salt: int = ROWS_PER_SALT,
        how: str = "inner",
    ) -> DataFrame:
        """Join the lookup values to ``rows``, salting on ``spread_by``, which must vary per key.

        Skew detection scans ``rows`` a second time, so checkpoint it if it is expensive to compute.
        """
        if self._is_small:
            return rows.join(F.broadcast(self._values), self._keys, how)
        return salted_join(
            rows, self._values, self._keys, spread_by, how, rows_per_salt
        )


def salted_join(
    rows: DataFrame,
    values: DataFrame,
    keys: Sequence[str],
    spread_by: Column | str,
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Run an inner or left join, salting skewed keys to spread their ``rows`` over several tasks.

    ``values`` should have few rows per key. Pass ``counts``, with the keys and their row ``count``,
    to avoid an extra scan of ``rows``; keys missing from it are assumed not to be skewed.
    """
    counts = rows.groupBy(*keys).count() if counts is None else counts
    max_salts = F.lit(_SALTS_PER_TASK * get_target_parallelism(rows.sparkSession))
    skewed_keys_df = checkpoint(
        counts.where(F.col("count") > rows_per_salt)
        .orderBy(F.desc("count"))
        .limit(MAX_SALTED_KEYS)
        .select(
            *keys,
            F.least(F.ceil(F.col("count") / rows_per_salt), max_salts).alias("_salts"),
        )
    )
    n_salts = F.coalesce("_salts", F.lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.join(F.broadcast(skewed_keys_df), list(keys), "left")
        return joined_df.withColumn("_salt", salt).drop("_salts")

    replicated_df = with_salt(values, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    salted_df = with_salt(rows, F.pmod(F.xxhash64(spread_by), n_salts))
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")

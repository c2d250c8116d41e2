"""The training set container and the base interfaces for learners and fitted models."""

import math
from abc import ABC, abstractmethod
from dataclasses import dataclass
from functools import reduce
from typing import ClassVar, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.columns import VECTOR_COLUMN
from tillwatch.operators.imbalance import ClassCounts
from tillwatch.operators.vectors import compute_block_count
from tillwatch.runtime import checkpoint_and_release_shuffle

SEED = 42

# Model kinds, as stored in bundles.
CLASSIFIER = "sup"
DETECTOR = "unsup"

Constants = dict[str, float]

# Each repartition pass rescans the input, so only large inputs use several, and the count is capped.
_ROWS_PER_TURN = 2_000_000
_MAX_TURNS = 4


@dataclass(frozen=True)
class TrainingSet:
    """Rows of ``txn_id``, ``time_sec``, ``is_fraud`` and the feature vector, checkpointed for reuse."""

    rows: DataFrame
    counts: ClassCounts

    @classmethod
    def of(cls, rows: DataFrame, counts: ClassCounts | None = None) -> "TrainingSet":
        """Repartition and checkpoint the rows. No learner depends on row order or partitioning.

        Partitions are balanced by row count because input splits are skewed: a split of a highly
        compressed file expands to many times its size in vectors, and splits from later periods
        hold no training rows. Large inputs are shuffled in several passes, so that only part of
        the data is duplicated on disk at any time.
        """
        counts = counts or ClassCounts.of(rows)
        rows = rows.select("txn_id", "time_sec", "is_fraud", VECTOR_COLUMN)
        n_passes = min(counts.n_rows // _ROWS_PER_TURN + 1, _MAX_TURNS)
        n_partitions = max(math.ceil(compute_block_count(counts.n_rows) / n_passes), 2)
        hash_key = F.xxhash64("txn_id")

        def repartition_subset(pass_no: int) -> DataFrame:
            subset = rows.where(F.pmod(hash_key, F.lit(n_passes)) == pass_no)
            # Vary the key per pass: a union would merge the partitions of identically partitioned inputs.
            return checkpoint_and_release_shuffle(
                subset.repartition(n_partitions, hash_key.bitwiseXOR(pass_no))
            )

        return cls(
            reduce(DataFrame.union, map(repartition_subset, range(n_passes))), counts
        )

    @property
    def spark(self) -> SparkSession:
        """The SparkSession that the rows belong to."""
        return self.rows.sparkSession

    @property
    def n_features(self) -> int:
        """The length of the feature vectors."""
        return len(self.rows.first()[VECTOR_COLUMN])

    @property
    def legitimate(self) -> DataFrame:
        """The non-fraud rows, used to train anomaly detectors."""
        return self.rows.where("is_fraud = 0")


class Model(ABC):
    """A fitted model, serialised as one table and a few constants, never as a pickle.

    Subclasses are registered automatically by ``family``, which bundles use to look them up on load.
    """

    family: ClassVar[str]
    families: ClassVar[dict[str, type["Model"]]] = {}

    def __init_subclass__(cls):
        Model.families[cls.family] = cls

    @abstractmethod
    def score(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Score each row's feature vector and add the result as ``output_col``.

        Classifiers return a fraud probability. Detectors return a raw score on a model-specific
        scale, where higher means more normal.
        """

    @abstractmethod
    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the model's parameters as a DataFrame."""

    @classmethod
    @abstractmethod
    def from_table(cls, table: DataFrame, constants: Constants) -> "Model":
        """Rebuild a model from the output of :meth:`to_table` and :meth:`constants`."""

    def constants(self) -> Constants:
        """Return the model's scalar parameters, such as an intercept."""
        return {}

    def save_extras(self, table_dir: str) -> None:
        """Save non-tabular artifacts in the table's directory, under names starting with ``_``."""


class Learner(Protocol):
    """An estimator. Its ``repr`` must include every hyperparameter, as a dataclass's does."""

    def fit(self, training: TrainingSet) -> Model:
        """Fit a model on the training split."""


@dataclass(frozen=True)
class ModelSpec:
    """An entry in a model set: the score column name, display title, model kind and learner."""

    name: str
    title: str
    kind: str
    learner: Learner

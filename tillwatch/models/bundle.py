"""A model bundle: the scaler and fitted models needed to score new transactions."""

from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Row

from tillwatch.columns import VECTOR_COLUMN
from tillwatch.errors import BundleError
from tillwatch.models.base import DETECTOR, Model
from tillwatch.operators.normalising import (
    Range,
    compute_finite_ranges,
    normalise_by_ranges,
)
from tillwatch.operators.scaling import Scaler


@dataclass(frozen=True)
class Member:
    """A fitted model in a bundle. ``raw_range`` is a detector's raw score range on held-out rows."""

    name: str
    model_no: int
    title: str
    kind: str
    model: Model
    raw_range: Range = (0.0, 1.0)

    @classmethod
    def listed_as(cls, entry: Row, model: Model) -> "Member":
        """Build a member from a loaded model and its metadata entry in the bundle's model list."""
        raw_range = (entry.raw_min, entry.raw_max)
        return cls(
            entry.model, entry.model_no, entry.title, entry.model_kind, model, raw_range
        )


@dataclass(frozen=True)
class Bundle:
    """A scaler and its fitted models, with members ordered by ``model_no``."""

    scaler: Scaler
    members: tuple[Member, ...]

    @classmethod
    def of(cls, scaler: Scaler, members: Iterable[Member]) -> "Bundle":
        """Build a bundle, sorting the members by ``model_no``."""
        return cls(scaler, tuple(sorted(members, key=lambda member: member.model_no)))

    @property
    def names(self) -> list[str]:
        """The names of all models."""
        return [member.name for member in self.members]

    @property
    def scores(self) -> list[str]:
        """The score column names of a prediction: one per model, then the ensemble."""
        return [*self.names, "ensemble"]

    @property
    def detectors(self) -> list[str]:
        """The names of the anomaly detectors, whose raw scores need normalising."""
        return [member.name for member in self.members if member.kind == DETECTOR]

    def only(self, names: Iterable[str]) -> "Bundle":
        """Return a bundle containing only the named models."""
        names = list(names)
        require_models(self.names, names)
        return replace(self, members=tuple(m for m in self.members if m.name in names))

    def model(self, name: str) -> Model:
        """Return the fitted model with the given name."""
        return self.only([name]).members[0].model

    def outputs(self, vectors: DataFrame) -> DataFrame:
        """Add each model's probability or raw score as a column named after the model."""
        for member in self.members:
            vectors = member.model.score(vectors, member.name)
        return vectors.drop(VECTOR_COLUMN)

    def independent_scores(self, vectors: DataFrame) -> DataFrame:
        """Return :meth:`outputs` with detectors normalised by stored ranges, independent of other rows."""
        ranges = {m.name: m.raw_range for m in self.members if m.kind == DETECTOR}
        return normalise_by_ranges(self.outputs(vectors), ranges)

    def with_ranges_of(self, held_out_outputs: DataFrame) -> "Bundle":
        """Return a copy with each detector's range computed from the :meth:`outputs` of held-out rows."""
        ranges = compute_finite_ranges(held_out_outputs, self.detectors)
        members = (
            replace(m, raw_range=ranges.get(m.name, m.raw_range)) for m in self.members
        )
        return replace(self, members=tuple(members))


def require_models(available: Iterable[str], required: Iterable[str]) -> None:
    """Raise a single ``BundleError`` listing all required models that are missing."""
    if missing := sorted(set(required) - set(available)):
        raise BundleError(
            f"The bundle is incomplete: it has no model {', '.join(missing)}."
        )

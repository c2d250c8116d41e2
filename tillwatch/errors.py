"""Exceptions raised when a job cannot use its input."""

from collections.abc import Iterable


class TillwatchError(Exception):
    """Base class for all tillwatch exceptions."""


class MissingColumnsError(TillwatchError, ValueError):
    """Raised when the input lacks required columns. Lists every missing column."""

    def __init__(self, columns: Iterable[str]):
        self.columns = list(columns)
        super().__init__(f"Missing columns: {', '.join(self.columns)}")


class TrainingDataError(TillwatchError, ValueError):
    """Raised when the requested model cannot be fitted on the training split."""


class ConvergenceError(TillwatchError):
    """Raised when an iterative fit does not converge within its iteration limit."""


class BundleError(TillwatchError):
    """Raised when a model bundle is missing, is incomplete or lacks a requested model."""

"""Convert model outputs to anomaly scores, blended scores, verdicts and risk bands."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwatch.functions.numeric import is_finite

# Verdict labels, default and allowed decision thresholds, and risk band lower bounds.
FRAUD = "FRAUD"
LEGITIMATE = "Legitimate"
DEFAULT_THRESHOLD = 0.5
MIN_THRESHOLD = 0.1
MAX_THRESHOLD = 0.9
MEDIUM_RISK_THRESHOLD = 0.4
HIGH_RISK_THRESHOLD = 0.7

# Weight of the classifier in the ensemble score.
CLASSIFIER_WEIGHT = 0.7


def require_valid_threshold(threshold: float) -> None:
    """Raise ``ValueError`` if the decision threshold is outside the allowed range."""
    if not MIN_THRESHOLD <= threshold <= MAX_THRESHOLD:
        raise ValueError(
            f"The threshold must lie from {MIN_THRESHOLD} to {MAX_THRESHOLD}: {threshold}"
        )


def threshold_or_default(threshold: Column | str) -> Column:
    """Return the requested decision threshold, or the default if it is null."""
    return F.coalesce(threshold, F.lit(DEFAULT_THRESHOLD))


def anomaly_score(raw: Column, low: Column, high: Column) -> Column:
    """Min-max scale and invert a raw score so that ``low`` maps to 1 and ``high`` to 0.

    Higher raw scores are more normal. Returns 0 for a zero-width range, and null if the raw score
    is not finite.
    """
    rescaled = F.when(high == low, 0.0).otherwise(
        1.0 - F.try_divide(raw - low, high - low)
    )
    return F.when(is_finite(raw), rescaled)


def fitted_anomaly_score(raw: Column, low: Column, high: Column) -> Column:
    """Compute :func:`anomaly_score` using a range fitted on other rows, clipped to [0, 1]."""
    clipped = F.when(raw < low, low).when(raw > high, high).otherwise(raw)
    return F.when(~F.isnan(raw), anomaly_score(clipped, low, high))


def blend_scores(
    classifier_score: Column,
    detector_score: Column,
    weight: Column | float = CLASSIFIER_WEIGHT,
) -> Column:
    """Return the weighted mean of a fraud probability and an anomaly score."""
    return weight * classifier_score + (1 - weight) * detector_score


def verdict(score: Column, threshold: Column | float = DEFAULT_THRESHOLD) -> Column:
    """Return ``FRAUD`` if score >= threshold, else ``Legitimate``; null for non-finite scores."""
    return F.when(
        is_finite(score), F.when(score >= threshold, FRAUD).otherwise(LEGITIMATE)
    )


def risk_band(score: Column) -> Column:
    """Return ``low``, ``medium`` or ``high`` using fixed cutoffs; null for non-finite scores."""
    band = (
        F.when(score >= HIGH_RISK_THRESHOLD, "high")
        .when(score >= MEDIUM_RISK_THRESHOLD, "medium")
        .otherwise("low")
    )
    return F.when(is_finite(score), band)

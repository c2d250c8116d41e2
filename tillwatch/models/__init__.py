"""Training and scoring of classifiers and anomaly detectors on Spark."""

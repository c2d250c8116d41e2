"""Card-fraud analytics on Spark: profile, train, evaluate, explain and score."""

__version__ = "0.1.0"

"""Column, split and score names shared by all jobs."""

COMPONENTS = tuple(f"v{i}" for i in range(1, 29))
RAW_FEATURES = ("time_sec", *COMPONENTS, "amount")
DERIVED_FEATURES = ("log_amount", "time_hour")
FEATURES = (*COMPONENTS, *DERIVED_FEATURES)

# Standardised features as a single array<double>, in the order used for training.
VECTOR_COLUMN = "feature_vector"

SPLITS = ("train", "validation", "test")

CLASSIFIERS = ("logistic", "random_forest", "boost_depthwise", "boost_leafwise")
DETECTORS = ("isolation_forest", "one_class_svm", "lof")
SCORE_NAMES = (*CLASSIFIERS, *DETECTORS, "ensemble")

# The two models whose blended score determines the verdict.
MAIN_CLASSIFIER = "boost_leafwise"
MAIN_DETECTOR = "isolation_forest"
MAIN_MODELS = (MAIN_CLASSIFIER, MAIN_DETECTOR)

_EXTERNAL_NAMES = {
    "time_sec": "Time",
    **{component: component.upper() for component in COMPONENTS},
    "amount": "Amount",
    "is_fraud": "Class",
}


def external_name(column: str) -> str:
    """Return the name used for a column in CSV headers and JSON requests."""
    return _EXTERNAL_NAMES.get(column, column)


def quote_identifier(column: str) -> str:
    """Backtick-quote a column name so special characters are safe in SQL and ``F.col``."""
    return "`" + column.replace("`", "``") + "`"

"""Read a model bundle from the warehouse layout, where the standard models share four tables.

``bundle_models`` lists the models and ``bundle_features`` holds the scaler and the logistic
coefficients. ``bundle_nodes`` holds the tree nodes, and ``bundle_points`` holds the support
vectors and the reference points of the local outlier factor model.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillwatch.columns import CLASSIFIERS, DETECTORS
from tillwatch.errors import BundleError
from tillwatch.models.boosting import BoostedModel
from tillwatch.models.bundle import Bundle, Member, require_models
from tillwatch.models.forest import ForestModel
from tillwatch.models.isolation import IsolationModel
from tillwatch.models.lof import OutlierFactorModel
from tillwatch.models.logistic import LogisticModel
from tillwatch.models.svm import KernelModel
from tillwatch.operators.scaling import Scaler
from tillwatch.runtime import map_concurrently, run_concurrently

_SHARED_TABLES = {"bundle_features", "bundle_models"}

# Maps each standard model to its class and the table that holds its parameters.
_MODEL_CLASS_AND_TABLE = {
    "logistic": (LogisticModel, "bundle_features"),
    "random_forest": (ForestModel, "bundle_nodes"),
    "boost_depthwise": (BoostedModel, "bundle_nodes"),
    "boost_leafwise": (BoostedModel, "bundle_nodes"),
    "isolation_forest": (IsolationModel, "bundle_nodes"),
    "one_class_svm": (KernelModel, "bundle_points"),
    "lof": (OutlierFactorModel, "bundle_points"),
}


def read_scaler_table(spark: SparkSession, data_dir: str) -> Scaler:
    """Load only the scaler and the feature order."""
    return Scaler.from_table(_read_bundle_table(spark, data_dir, "bundle_features"))


def read_bundle_tables(
    spark: SparkSession,
    data_dir: str,
    model_names: Sequence[str] = CLASSIFIERS + DETECTORS,
) -> Bundle:
    """Load the named models and the scaler, reading only the required tables."""
    require_models(_MODEL_CLASS_AND_TABLE, model_names)
    table_names = _SHARED_TABLES | {
        _MODEL_CLASS_AND_TABLE[name][1] for name in model_names
    }
    tables = dict(
        zip(
            table_names,
            map_concurrently(
                spark, partial(_read_bundle_table, spark, data_dir), table_names
            ),
        )
    )
    model_name_dfs = [
        tables[table].select("model") for table in table_names - _SHARED_TABLES
    ]
    model_entries, scaler, *model_name_rows = run_concurrently(
        spark,
        tables["bundle_models"].where(F.col("model").isin(*model_names)).collect,
        lambda: Scaler.from_table(tables["bundle_features"]),
        *(
            df.where(F.col("model").isin(*model_names)).distinct().collect
            for df in model_name_dfs
        ),
    )
    require_models((entry.model for entry in model_entries), model_names)
    models_with_params = {row.model for rows in model_name_rows for row in rows}

    def load_member(entry: Row) -> Member:
        model_class, table = _MODEL_CLASS_AND_TABLE[entry.model]
        params_df = tables[table]
        if "model" in params_df.columns:
            params_df = params_df.where(F.col("model") == entry.model)
        if not (
            entry.model in models_with_params
            if "model" in params_df.columns
            else scaler.features
        ):
            raise BundleError(
                f"The bundle is incomplete: {table} has no model {entry.model}."
            )
        constants = {"intercept": entry.intercept, "gamma": entry.gamma}
        return Member.listed_as(entry, model_class.from_table(params_df, constants))

    return Bundle.of(scaler, map_concurrently(spark, load_member, model_entries))


def _read_bundle_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    try:
        return spark.read.parquet(f"{data_dir}/{table}.parquet")
    except AnalysisException as error:
        raise BundleError(
            f"No complete model bundle in {data_dir}: it lacks {table}."
        ) from error

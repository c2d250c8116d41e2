"""Tests for saving and loading model bundles."""

from dataclasses import replace
from pathlib import Path

import pytest

from tests.builders import make_uploads
from tillwatch.errors import BundleError
from tillwatch.plans.scoring import build_upload_vectors
from tillwatch.sources.bundle_tables import read_bundle_tables


def outputs(spark, bundle):
    uploads_df = spark.createDataFrame(make_uploads())
    return bundle.outputs(build_upload_vectors(uploads_df, bundle)).select(
        "txn_id", *bundle.names
    )


def test_rejects_bundle_tables_with_missing_model_rows(spark, small_dir, out):
    for name in ("bundle_features", "bundle_models", "bundle_nodes"):
        df = spark.read.parquet(f"{small_dir}/{name}.parquet")
        df = df.where("model != 'boost_leafwise'") if name == "bundle_nodes" else df
        df.write.parquet(f"{out}/{name}.parquet")
    with pytest.raises(BundleError, match="no model boost_leafwise"):
        read_bundle_tables(spark, out, ["boost_depthwise", "boost_leafwise"])

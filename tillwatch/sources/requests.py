"""Parse the JSON payloads of single-transaction requests into typed columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.columns import COMPONENTS, external_name
from tillwatch.functions.numeric import is_finite, string_array
from tillwatch.functions.verdicts import threshold_or_default
from tillwatch.operators.fences import with_column_evaluated_once

REQUEST_VALUE_COLUMNS = ("time_sec", "amount", *COMPONENTS)
VALID = "valid"


def _parse_number(value: Column) -> Column:
    """Cast a variant to double: 0 (the form's default) if missing or null, NaN if non-numeric."""
    is_number = F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    is_missing = value.isNull() | F.is_variant_null(value)
    return (
        F.when(is_missing, 0.0)
        .when(is_number, value.cast("double"))
        .otherwise(float("nan"))
    )


def parse_requests(requests_df: DataFrame) -> DataFrame:
    """Add ``status`` and the parsed values of valid requests, and default a null ``threshold``.

    The status is the first match among ``malformed``, ``not_a_number``, ``negative_amount`` and
    ``valid``. Unknown keys are ignored. Supports both batch and streaming DataFrames.
    """
    # The JSON parser stops after the first complete value. Parsing [payload, checksum] instead
    # detects trailing content after the object, since a payload cannot contain its own checksum.
    checksum = F.md5("payload")
    wrapped_payload = F.concat(
        F.lit("["), "payload", F.lit(',"'), checksum, F.lit('"]')
    )
    payload_map = F.when(
        F.try_variant_get("_parsed", "$[1]", "string") == checksum,
        F.try_variant_get("_parsed", "$[0]", "map<string, variant>"),
    )
    parsed = F.col("_parsed")
    keys = string_array(map(external_name, REQUEST_VALUE_COLUMNS))
    numbers = F.when(
        parsed.isNotNull(), F.transform(keys, lambda key: _parse_number(parsed[key]))
    )
    for parse_expr in (F.try_parse_json(wrapped_payload), payload_map, numbers):
        requests_df = with_column_evaluated_once(requests_df, "_parsed", parse_expr)

    status = (
        F.when(parsed.isNull(), "malformed")
        .when(~F.forall(parsed, is_finite), "not_a_number")
        .when(parsed[REQUEST_VALUE_COLUMNS.index("amount")] < 0, "negative_amount")
        .otherwise(VALID)
    )
    value_exprs = (
        f"if(status = '{VALID}', _parsed[{i}], NULL) AS {name}"
        for i, name in enumerate(REQUEST_VALUE_COLUMNS)
    )
    return (
        with_column_evaluated_once(requests_df, "status", status)
        .withColumn("threshold", threshold_or_default("threshold"))
        .selectExpr("* EXCEPT (_parsed)", *value_exprs)
    )

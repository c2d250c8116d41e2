"""DuckDB SQL equivalents of the queries in :mod:`tillwatch.queries.profile`."""

from tillwatch.columns import DERIVED_FEATURES, RAW_FEATURES
from tillwatch.operators.profiling import DENSITY_FEATURES
from tillwatch.queries.common_sql import USABLE

_PROFILED_COLUMNS = (*RAW_FEATURES, *DERIVED_FEATURES, "is_fraud")

_LABEL_COUNT_AGGREGATES = """
    count(*) AS n_rows, count(*) FILTER (is_fraud IN (0, 1)) AS n_labelled,
    count(*) FILTER (is_fraud = 1) AS n_frauds,
    100 * n_frauds / nullif(n_labelled, 0) AS fraud_pct"""

_CORRELATIONS_CTES = f"""{USABLE},
    cells AS (
        SELECT txn_id, is_fraud, unnest({list(_PROFILED_COLUMNS)}) AS feature,
               unnest([{", ".join(_PROFILED_COLUMNS)}]) AS value
        FROM usable),
    correlations AS (
        SELECT feature, nullif(corr(value, is_fraud), 'nan'::DOUBLE) AS correlation,
               (row_number() OVER (ORDER BY abs(correlation) DESC NULLS LAST, feature))::INT
                   AS place,
               count(value) AS n_rows, sum(is_fraud)::BIGINT AS n_frauds
        FROM (SELECT unnest({list(_PROFILED_COLUMNS)}) AS feature) LEFT JOIN cells USING (feature)
        WHERE feature != 'is_fraud' GROUP BY feature)"""


def _histograms_sql(select_exprs: str, bins: int) -> str:
    return f"""
    WITH {USABLE}, points AS (SELECT is_fraud, {select_exprs} FROM usable),
    ranges AS (
        SELECT feature, is_fraud, count(*) AS class_rows,
               if(min(value) = max(value), 0.5e0, 0) AS pad,
               min(value) - pad AS low, max(value) + pad AS high
        FROM points GROUP BY feature, is_fraud),
    bins AS (
        SELECT *, low + bin_no * ((high - low) / {bins}) AS bin_low,
               if(bin_no = {bins - 1}, high, low + (bin_no + 1) * ((high - low) / {bins}))
                   AS bin_high
        FROM ranges, range({bins}) AS numbers(bin_no))
    SELECT b.feature, b.is_fraud, bin_no::INT AS bin_no, bin_low, bin_high, count(value) AS n_rows,
           n_rows / nullif(class_rows * (bin_high - bin_low), 0) AS density
    FROM bins AS b LEFT JOIN points AS p ON b.feature = p.feature AND b.is_fraud = p.is_fraud
         AND value >= bin_low AND (value < bin_high OR bin_no = {bins - 1})
    GROUP BY b.feature, b.is_fraud, bin_no, bin_low, bin_high, class_rows"""


DATASET_SUMMARY = f"SELECT {_LABEL_COUNT_AGGREGATES} FROM card_txns"

BATCH_SUMMARY = f"""
    SELECT batches.*, whole.n_rows AS total_rows, whole.fraud_pct AS total_fraud_pct
    FROM (SELECT batch_id, {_LABEL_COUNT_AGGREGATES} FROM card_txns GROUP BY batch_id) AS batches,
         ({DATASET_SUMMARY}) AS whole"""

CLASS_DISTRIBUTION = f"""
    WITH {USABLE}
    SELECT is_fraud, if(is_fraud = 1, 'Fraud', 'Legitimate') AS class_name, count(*) AS n_rows,
           100 * n_rows / sum(n_rows) OVER () AS share_pct,
           (row_number() OVER (ORDER BY n_rows DESC, is_fraud))::INT AS place
    FROM usable GROUP BY is_fraud"""

AMOUNT_HISTOGRAM = f"""
    SELECT * EXCLUDE (feature, density)
    FROM ({_histograms_sql("'amount' AS feature, least(amount, 500) AS value", 60)})"""

FEATURE_DENSITY = _histograms_sql(
    f"unnest({list(DENSITY_FEATURES)}) AS feature,"
    f" unnest([{', '.join(DENSITY_FEATURES)}]) AS value",
    bins=50,
)

AMOUNT_TIME_POINTS = f"""
    WITH {USABLE}
    SELECT txn_id, is_fraud, time_sec / 3600 AS elapsed_hours, least(amount, 500) AS capped_amount
    FROM usable"""

FRAUD_BY_HOUR = f"""
    WITH {USABLE}
    SELECT floor(time_hour)::INT AS hour_of_day, count(*) AS n_rows,
           sum(is_fraud)::BIGINT AS n_frauds,
           100 * n_frauds / n_rows AS fraud_pct,
           avg(least(amount, 500)) FILTER (is_fraud = 0) AS mean_legitimate_amount,
           avg(least(amount, 500)) FILTER (is_fraud = 1) AS mean_fraud_amount
    FROM usable GROUP BY hour_of_day"""

LABEL_CORRELATION = (
    f"WITH {_CORRELATIONS_CTES} SELECT feature, correlation, place FROM correlations"
)

CORRELATION_MATRIX = f"""
    WITH {_CORRELATIONS_CTES},
    chosen AS (SELECT feature FROM correlations WHERE place <= 15 UNION ALL SELECT 'is_fraud'),
    chosen_cells AS (FROM cells SEMI JOIN chosen USING (feature)),
    pairs AS (
        SELECT a.feature AS feature_a, b.feature AS feature_b,
               nullif(corr(a.value, b.value), 'nan'::DOUBLE) AS correlation
        FROM chosen_cells AS a JOIN chosen_cells AS b USING (txn_id) GROUP BY ALL)
    FROM (FROM chosen AS a(feature_a), chosen AS b(feature_b))
    LEFT JOIN pairs USING (feature_a, feature_b)"""

PROFILE_REPORT = f"""
    WITH {_CORRELATIONS_CTES}
    SELECT feature, place, abs(correlation) AS abs_corr, n_rows, n_frauds,
           100 * n_frauds / n_rows AS fraud_pct
    FROM correlations WHERE place <= 15 AND n_rows > 0"""

"""DuckDB SQL equivalents of the queries in :mod:`tillwatch.queries.history`."""

from tillwatch.columns import FEATURES, RAW_FEATURES
from tillwatch.queries.common_sql import SCORABLE_UPLOADS, SPLIT_ROWS, each

_VALIDATED_COLUMNS = (*RAW_FEATURES, "is_fraud")
_STANDARDISED_COLUMNS = each(
    "({name} - means[{no}]) / scales[{no}] AS {name}", FEATURES
)

PREPARED_CTES = f"""{SPLIT_ROWS},
    feature_values AS (
        SELECT split, unnest({list(FEATURES)}) AS feature,
               unnest(range({len(FEATURES)}))::INT AS feature_no,
               unnest([{", ".join(FEATURES)}]) AS value
        FROM split_rows),
    statistics AS (
        SELECT feature, feature_no, count(*) AS n_rows, avg(value) AS feat_mean,
               if(min(value) = max(value), 1, stddev_pop(value)) AS feat_scale
        FROM feature_values WHERE split = 'train' GROUP BY ALL),
    scaler AS (
        SELECT list(feat_mean ORDER BY feature_no) AS means,
               list(feat_scale ORDER BY feature_no) AS scales
        FROM statistics HAVING count(*) > 0),
    prepared AS (SELECT txn_id, split, is_fraud, {_STANDARDISED_COLUMNS} FROM split_rows, scaler)"""

VALIDATE_TRANSACTIONS = f"""
    SELECT txn_id, column_name, batch_id,
           CASE WHEN value IS NULL THEN 'missing' WHEN NOT isfinite(value) THEN 'not_finite'
                WHEN column_name = 'amount' AND value <= -1 THEN 'out_of_range'
                WHEN column_name = 'is_fraud' AND value NOT IN (0, 1) THEN 'out_of_range' END
                    AS problem
    FROM (SELECT txn_id, batch_id, unnest({list(_VALIDATED_COLUMNS)}) AS column_name,
                 unnest([{", ".join(_VALIDATED_COLUMNS)}]) AS value
          FROM card_txns)
    WHERE problem IS NOT NULL"""

TIME_ORDER = """
    SELECT txn_id, time_sec,
           row_number() OVER (ORDER BY if(isnan(time_sec), NULL, time_sec) NULLS LAST, txn_id) - 1
               AS row_pos
    FROM card_txns"""

TEMPORAL_SPLIT = f"WITH {SPLIT_ROWS} SELECT txn_id, time_sec, is_fraud, row_pos, split FROM split_rows"

SPLIT_SUMMARY = f"""
    WITH {SPLIT_ROWS}
    SELECT split, count(*) AS n_rows, sum(is_fraud)::BIGINT AS n_frauds,
           min(time_sec) AS first_time, max(time_sec) AS last_time
    FROM split_rows GROUP BY split"""

EARLIEST_NORMAL_ROWS = f"""
    WITH {SPLIT_ROWS}
    SELECT txn_id, (row_number() OVER (ORDER BY row_pos))::INT AS place, time_sec, amount
    FROM split_rows WHERE split = 'train' AND is_fraud = 0 QUALIFY place <= 10000"""

IMBALANCE_STATS = f"""
    WITH {SPLIT_ROWS}
    SELECT count(*) FILTER (is_fraud = 0) AS n_legitimate,
           count(*) FILTER (is_fraud = 1) AS n_frauds,
           n_legitimate / nullif(n_frauds, 0) AS fraud_weight, avg(is_fraud) AS contamination,
           if(2 * contamination > 0.1e0, 0.1e0, 2 * contamination) AS nu
    FROM split_rows WHERE split = 'train'"""

BALANCED_WEIGHTS = f"""
    WITH {SPLIT_ROWS}
    SELECT txn_id, is_fraud,
           count(*) OVER () / (2 * count(*) OVER (PARTITION BY is_fraud)) AS weight
    FROM split_rows WHERE split = 'train'"""

SCALER_STATS = f"WITH {PREPARED_CTES} FROM statistics"

PREPARE_SPLITS = f"WITH {PREPARED_CTES} FROM prepared"

LEGITIMATE_TRAINING_ROWS = f"""
    WITH {PREPARED_CTES}
    SELECT * EXCLUDE (split, is_fraud) FROM prepared WHERE split = 'train' AND is_fraud = 0"""

STANDARDIZE = f"""
    WITH {PREPARED_CTES}, {SCORABLE_UPLOADS}
    SELECT id AS txn_id, batch AS upload_id, {_STANDARDISED_COLUMNS} FROM scorable, scaler"""

SPLIT_FEATURE_SHIFT = f"""
    WITH {PREPARED_CTES}
    SELECT split, feature, count(*) AS n_rows, avg(z) AS mean_z, stddev_pop(z) AS std_z,
           min(z) AS min_z, max(z) AS max_z
    FROM (SELECT split, feature, (value - feat_mean) / feat_scale AS z
          FROM feature_values JOIN statistics USING (feature) WHERE split != 'train')
    GROUP BY ALL"""

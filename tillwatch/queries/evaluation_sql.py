"""DuckDB SQL equivalents of the queries in :mod:`tillwatch.queries.evaluation`."""

from tillwatch.columns import CLASSIFIERS, DETECTORS, SCORE_NAMES
from tillwatch.operators.curves import METRICS
from tillwatch.queries.blending_sql import COLUMN_PER_MODEL, LOGS
from tillwatch.queries.common_sql import (
    COST,
    ENSEMBLE,
    QUALITY,
    SPLIT_ROWS,
    confusion,
    each,
    normalised,
    outcomes,
    risk,
    rounded,
    steps,
)

_LABELLED_CTES = f"""{LOGS},
    labelled AS (
        SELECT probabilities.*, is_fraud, amount FROM probabilities JOIN card_txns USING (txn_id)
        WHERE is_fraud IN (0, 1))"""

_STEPS_CTES = f"{_LABELLED_CTES}, {steps('labelled', 'model')}"


def _grid_counts_sql(n_points: int) -> str:
    return f"""{_LABELLED_CTES},
    grid AS (
        SELECT i::INT AS grid_no,
               if(i = {n_points - 1}, 0.99e0, i * (0.98e0 / {n_points - 1}) + 0.01e0) AS threshold
        FROM range({n_points}) AS numbers(i)),
    grid_counts AS (
        SELECT * EXCLUDE (tn)
        FROM (SELECT model, grid_no, threshold, {confusion("threshold")}
              FROM labelled, grid GROUP BY ALL))"""


PR_CURVE = f"""
    WITH {_STEPS_CTES}
    SELECT model, tp, fp, score AS threshold, precision, recall, n_frauds / n_rows AS baseline
    FROM steps
    UNION ALL SELECT model, 0, 0, NULL, 1, 0, n_frauds / n_rows FROM summary"""

ROC_CURVE = f"""
    WITH {_STEPS_CTES}
    SELECT model, tp, fp, threshold, tp / nullif(n_frauds, 0) AS tpr,
           fp / nullif(n_legitimate, 0) AS fpr
    FROM (SELECT model, tp, fp, score AS threshold, n_frauds, n_legitimate FROM steps
          WINDOW down AS (PARTITION BY model ORDER BY score DESC)
          QUALIFY row_number() OVER down = 1 OR [p, q] IS DISTINCT FROM lead([p, q]) OVER down
          UNION ALL SELECT model, 0, 0, NULL, n_frauds, n_legitimate FROM summary)"""

PR_AREAS = f"""
    WITH {_STEPS_CTES}
    SELECT model, n_rows, n_frauds, auprc AS average_precision, trapezoid_area FROM summary"""

ROC_AUC = (
    f"WITH {_STEPS_CTES} SELECT model, n_frauds, n_legitimate, roc_auc FROM summary"
)

BEST_THRESHOLD = f"WITH {_STEPS_CTES} SELECT model, threshold, f1 FROM summary"

CONFUSION_MATRIX = (
    f"WITH {_STEPS_CTES} SELECT model, threshold, tn, fp, fn, tp FROM summary"
)

MODEL_METRICS = f"""
    WITH {_STEPS_CTES}
    SELECT model, {", ".join(f"{rounded(name)} AS {name}" for name in (*METRICS, "threshold"))}
    FROM summary"""

METRICS_BY_BATCH = f"""
    WITH {_LABELLED_CTES}, {steps("labelled", "batch_id, model")}
    {outcomes("labelled", "batch_id, model")}"""

VALIDATION_TUNED_METRICS = f"""
    WITH {LOGS}, {SPLIT_ROWS},
    matched AS (
        SELECT model, score, split, is_fraud FROM probabilities JOIN split_rows USING (txn_id)),
    {steps("matched", "model, split")},
    chosen AS (
        SELECT model, threshold, f1 AS validation_f1 FROM summary WHERE split = 'validation'),
    tested AS (
        SELECT chosen.*, {confusion("threshold")}
        FROM matched JOIN chosen USING (model) WHERE split = 'test' GROUP BY ALL)
    SELECT tested.*, {QUALITY}, test_tuned_f1
    FROM tested
    JOIN (SELECT model, f1 AS test_tuned_f1 FROM summary WHERE split = 'test') USING (model)"""

THRESHOLD_SWEEP = f"WITH {_grid_counts_sql(200)} SELECT *, {QUALITY} FROM grid_counts"

COST_CURVE = f"WITH {_grid_counts_sql(100)} SELECT *, {COST} AS cost FROM grid_counts"

AMOUNT_COST_CURVE = f"""
    WITH {_grid_counts_sql(100)},
    losses AS (
        SELECT model, grid_no,
               sum(if(score < threshold AND is_fraud = 1,
                      if(isfinite(amount), greatest(amount, 0), 500), 0)) AS missed_loss
        FROM labelled, grid GROUP BY ALL)
    SELECT *, missed_loss + 5 * (tp + fp) + 50 * fp AS cost
    FROM grid_counts JOIN losses USING (model, grid_no)"""

MODEL_SIGNIFICANCE = f"""
    WITH {_LABELLED_CTES},
    shared AS (
        SELECT a.model AS model_a, b.model AS model_b, txn_id, a.is_fraud,
               a.score AS score_a, b.score AS score_b
        FROM labelled AS a JOIN labelled AS b USING (txn_id) WHERE a.model < b.model),
    placed AS (
        SELECT own.model_a, own.model_b, own.txn_id, own.is_fraud,
               avg(sign(own.score_a - other.score_a) * (own.is_fraud - 0.5e0) + 0.5e0) AS place_a,
               avg(sign(own.score_b - other.score_b) * (own.is_fraud - 0.5e0) + 0.5e0) AS place_b
        FROM shared AS own LEFT JOIN shared AS other
            ON (own.model_a, own.model_b, own.is_fraud)
                = (other.model_a, other.model_b, 1 - other.is_fraud)
        GROUP BY ALL)
    SELECT model_a, model_b, count(*) FILTER (is_fraud = 1) AS n_frauds,
           count(*) FILTER (is_fraud = 0) AS n_legitimate,
           avg(place_a) FILTER (is_fraud = 1) AS auc_a, avg(place_b) FILTER (is_fraud = 1) AS auc_b,
           auc_a - auc_b AS difference,
           sqrt(var_samp(place_a - place_b) FILTER (is_fraud = 1) / n_frauds
                + var_samp(place_a - place_b) FILTER (is_fraud = 0) / n_legitimate) AS std_error,
           difference - 1.96e0 * std_error AS ci_low, difference + 1.96e0 * std_error AS ci_high
    FROM placed GROUP BY model_a, model_b"""

MIN_COST_THRESHOLD = f"""
    SELECT model, grid_no, threshold, cost, cost / 1000 AS cost_thousands FROM ({COST_CURVE})
    QUALIFY row_number() OVER (PARTITION BY model ORDER BY cost, grid_no) = 1"""

CAPACITY_THRESHOLDS = f"""
    WITH {_STEPS_CTES}
    SELECT model, capacity_per_mille, threshold, tp, fp, fn, {QUALITY}
    FROM (SELECT model, score AS threshold, tp, fp, fn, n_rows FROM steps
          UNION ALL SELECT model, NULL, 0, 0, n_frauds, n_rows FROM summary),
         (SELECT unnest([1, 5, 10, 20, 50]) AS capacity_per_mille)
    WHERE 1000 * (tp + fp) <= capacity_per_mille * n_rows
    QUALIFY row_number() OVER (PARTITION BY model, capacity_per_mille ORDER BY threshold) = 1"""

RISK_BAND_OUTCOMES = f"""
    WITH {_LABELLED_CTES}
    SELECT model, {risk("score")} AS risk, count(*) AS n_rows, sum(is_fraud)::BIGINT AS n_frauds,
           avg(score) AS mean_score, avg(is_fraud) AS fraud_share
    FROM labelled GROUP BY ALL"""

EVALUATION_REPORT = f"""
    WITH {LOGS},
    wide AS (
        SELECT txn_id, {COLUMN_PER_MODEL}
        FROM (SELECT txn_id, model, score FROM probabilities UNION ALL SELECT txn_id, model, raw
              FROM raw_scores)
        GROUP BY txn_id),
    complete AS (
        SELECT is_fraud, {", ".join(CLASSIFIERS)},
               {", ".join(f"{normalised(name, 'true')} AS {name}" for name in DETECTORS)}
        FROM wide JOIN card_txns USING (txn_id)
        WHERE is_fraud IN (0, 1)
            AND {each("{name} IS NOT NULL", CLASSIFIERS + DETECTORS, " AND ")}),
    long AS (
        SELECT is_fraud, unnest({list(SCORE_NAMES)}) AS model, unnest(range(1, 9))::INT AS model_no,
               unnest([{", ".join(CLASSIFIERS + DETECTORS)}, {ENSEMBLE}]) AS score
        FROM complete),
    {steps("long", "model, model_no")}
    SELECT model, unnest({list(METRICS)}) AS metric, model_no,
           unnest([{", ".join(map(rounded, METRICS))}]) AS metric_value, n_rows
    FROM summary"""

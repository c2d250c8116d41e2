"""DuckDB SQL equivalents of the final output tables of :mod:`tillwatch.queries.streams`."""

from tillwatch.queries.blending_sql import LOGS
from tillwatch.queries.common_sql import COST, ENSEMBLE, confusion, risk, verdict
from tillwatch.queries.scoring_sql import FILE_SCORES_CTES, REQUEST_OUTPUTS_CTES

_VERDICTS_CTES = f"""{REQUEST_OUTPUTS_CTES},
    main_scores AS (
        SELECT id, boost_leafwise, if(raw_min = raw_max, 0,
                   least(greatest(1 - (isolation_forest - raw_min) / (raw_max - raw_min), 0), 1))
                       AS isolation_forest
        FROM outputs, bundle_models WHERE model = 'isolation_forest'),
    verdicts AS (
        SELECT request_id, session_id, sent_at, boost_leafwise, isolation_forest,
               {ENSEMBLE} AS ensemble,
               coalesce({verdict("ensemble", "threshold")}, 'Rejected') AS verdict
        FROM requests LEFT JOIN main_scores ON id = request_id)"""

SCORE_STREAM = (
    f"WITH RECURSIVE {_VERDICTS_CTES} SELECT * EXCLUDE (sent_at) FROM verdicts"
)

STREAM_LATEST_VERDICT = f"""
    WITH RECURSIVE {_VERDICTS_CTES}
    SELECT session_id, request_id, sent_at, ensemble, verdict, count(*) OVER whole AS n_requests,
           count(*) FILTER (verdict = 'FRAUD') OVER whole AS n_flagged
    FROM verdicts WHERE verdict != 'Rejected'
    WINDOW whole AS (PARTITION BY session_id)
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY sent_at DESC,
        request_id DESC) = 1"""

STREAM_REPLACE_PREDICTIONS = f"""
    WITH RECURSIVE {FILE_SCORES_CTES},
    current_files AS (
        SELECT file_name, file_id FROM checked WHERE len(absent) = 0
        QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY uploaded_at DESC,
            file_id DESC) = 1)
    SELECT file_name, row_no, file_id, ensemble, prediction
    FROM current_files JOIN file_scores USING (file_id)"""

STREAM_RISK_COUNTS = f"""
    WITH {LOGS}
    SELECT model, date_trunc('hour', scored_at) AS hour_start, count(*) AS n_scored,
           count(*) FILTER (score >= 0.5e0) AS n_flagged, count(*) FILTER (risk = 'low') AS n_low,
           count(*) FILTER (risk = 'medium') AS n_medium, count(*) FILTER (risk = 'high') AS n_high
    FROM (SELECT *, {risk("score")} AS risk FROM probabilities WHERE scored_at IS NOT NULL)
    GROUP BY ALL"""

STREAM_CONFUSION_COST = f"""
    WITH {LOGS}
    SELECT model, tn, fp, fn, tp, n_rows - tn - fp - fn - tp AS n_unlabelled, {COST} AS cost
    FROM (SELECT model, count(*) AS n_rows, {confusion("0.5e0")}
          FROM probabilities LEFT JOIN card_txns USING (txn_id) GROUP BY model)"""

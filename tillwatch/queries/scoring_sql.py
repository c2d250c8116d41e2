"""DuckDB SQL equivalents of the queries in :mod:`tillwatch.queries.scoring`."""

from tillwatch.columns import CLASSIFIERS, COMPONENTS, DETECTORS, FEATURES, SCORE_NAMES
from tillwatch.queries.common_sql import (
    ENSEMBLE,
    FINITE_FEATURES,
    LOG_AMOUNT,
    SCORABLE_UPLOADS,
    TIME_HOUR,
    each,
    normalised,
    outcomes,
    risk,
    rounded,
    steps,
    verdict,
)
from tillwatch.queries.intake_sql import CHECKED_FILES_CTES, REQUESTS_CTES


def _path_length_sql(n_rows: str) -> str:
    general_case = (
        f"2 * (ln({n_rows} - 1) + 0.5772156649) - 2 * ({n_rows} - 1) / {n_rows}"
    )
    return f"CASE WHEN {n_rows} <= 2 THEN {n_rows} - 1 ELSE {general_case} END"


def _unpivot_scores_sql(*id_columns: str) -> str:
    return f"""SELECT {", ".join(id_columns)}, unnest({list(SCORE_NAMES)}) AS model,
        unnest(range(1, 9))::INT AS model_no, unnest([{", ".join(SCORE_NAMES)}]) AS score"""


_ROUNDED_SCORE_COLUMNS = ", ".join(f"{rounded(name)} AS {name}" for name in SCORE_NAMES)

# Compute the stored models' outputs. Expects a "scorable" table with id, batch and the features.
MODEL_OUTPUTS_CTES = f"""
    stored AS (
        SELECT list(feat_mean ORDER BY feature_no) AS means,
               list(feat_scale ORDER BY feature_no) AS scales,
               list(coef ORDER BY feature_no) AS coefs,
               (SELECT map(list(model), list(intercept)) FROM bundle_models) AS intercepts
        FROM bundle_features),
    vectors AS (
        SELECT id, batch, [{each("({name} - means[{no}]) / scales[{no}]", FEATURES)}] AS z
        FROM scorable, stored),
    cells AS (
        SELECT id, generate_subscripts(z, 1) - 1 AS feature_no, unnest(z) AS value FROM vectors),
    walk AS (
        SELECT id, model, tree_no, node_no FROM vectors, bundle_nodes WHERE node_no = 0
        UNION ALL
        SELECT id, model, tree_no, if(value <= threshold, left_no, right_no)
        FROM walk JOIN bundle_nodes USING (model, tree_no, node_no)
        JOIN cells USING (id, feature_no)),
    leaves AS (
        SELECT id, favg(leaf_value) FILTER (model = 'random_forest') AS random_forest,
               fsum(leaf_value) FILTER (model = 'boost_depthwise') AS depthwise_sum,
               fsum(leaf_value) FILTER (model = 'boost_leafwise') AS leafwise_sum,
               avg(node_depth + {_path_length_sql("cover")} ORDER BY tree_no)
                   FILTER (model = 'isolation_forest') AS path_length
        FROM walk JOIN bundle_nodes USING (model, tree_no, node_no) WHERE feature_no < 0
        GROUP BY id),
    distances AS (
        SELECT id, bundle_points.* EXCLUDE (coords), list_distance(z, coords) AS d
        FROM vectors, bundle_points),
    kernel_sums AS (
        SELECT id, sum(alpha * exp(-gamma * d * d) ORDER BY point_no) AS one_class_svm
        FROM distances JOIN bundle_models USING (model) WHERE model = 'one_class_svm' GROUP BY id),
    outlier_factors AS (
        SELECT id, -list_avg(min_by(lrd, (d, point_no), 20))
                   * (1e-10 + list_avg(min_by(greatest(d, k_distance), (d, point_no), 20))) AS lof
        FROM distances WHERE model = 'lof' GROUP BY id),
    outputs AS (
        SELECT id, batch,
               1 / (1 + exp(-intercepts['logistic'] - list_dot_product(z, coefs))) AS logistic,
               random_forest,
               1 / (1 + exp(-intercepts['boost_depthwise'] - depthwise_sum)) AS boost_depthwise,
               1 / (1 + exp(-intercepts['boost_leafwise'] - leafwise_sum)) AS boost_leafwise,
               -pow(2, -path_length / ({_path_length_sql("256")})) AS isolation_forest, one_class_svm,
               lof
        FROM vectors JOIN leaves USING (id) JOIN kernel_sums USING (id)
        JOIN outlier_factors USING (id), stored)"""

_BATCH_SCORES_CTES = f"""{MODEL_OUTPUTS_CTES},
    scores AS (
        SELECT *, {ENSEMBLE} AS ensemble
        FROM (SELECT id, {", ".join(CLASSIFIERS)},
                     {", ".join(f"{normalised(name, 'batch')} AS {name}" for name in DETECTORS)}
              FROM outputs))"""

FILE_SCORES_CTES = f"""{CHECKED_FILES_CTES},
    scorable AS (
        SELECT * FROM (
            SELECT file_id, row_no, row_number() OVER (ORDER BY file_id, row_no) AS id,
                   file_id AS batch,
                   threshold, {", ".join(COMPONENTS)},
                   if(list_contains(checked.header, 'log_amount'), log_amount, {LOG_AMOUNT})
                       AS log_amount,
                   if(list_contains(checked.header, 'time_hour'), time_hour, {TIME_HOUR})
                       AS time_hour
            FROM records JOIN checked USING (file_id) WHERE len(absent) = 0)
        WHERE {FINITE_FEATURES}),
    {_BATCH_SCORES_CTES},
    file_scores AS (
        SELECT file_id, row_no, {_ROUNDED_SCORE_COLUMNS},
               {verdict("scores.ensemble", "coalesce(threshold, 0.5e0)")} AS prediction
        FROM scores JOIN scorable USING (id))"""

REQUEST_OUTPUTS_CTES = f"""{REQUESTS_CTES},
    scorable AS (
        SELECT *, request_id AS id, request_id AS batch, {LOG_AMOUNT} AS log_amount,
               {TIME_HOUR} AS time_hour
        FROM requests WHERE status = 'valid'),
    {MODEL_OUTPUTS_CTES}"""

STORED_CLASSIFIER_SCORES = f"""
    WITH RECURSIVE {SCORABLE_UPLOADS}, {MODEL_OUTPUTS_CTES}
    SELECT id AS txn_id, batch AS upload_id, {", ".join(CLASSIFIERS)} FROM outputs"""

STORED_DETECTOR_SCORES = f"""
    WITH RECURSIVE {SCORABLE_UPLOADS}, {MODEL_OUTPUTS_CTES}
    SELECT id AS txn_id, batch AS upload_id, {", ".join(DETECTORS)} FROM outputs"""

WRITE_PREDICTIONS = f"""
    WITH RECURSIVE {SCORABLE_UPLOADS}, {_BATCH_SCORES_CTES}
    SELECT uploads.* REPLACE (nullif(memo, '') AS memo), {_ROUNDED_SCORE_COLUMNS},
           {verdict("scores.ensemble")} AS prediction
    FROM uploads JOIN scores ON txn_id = id"""

SCORE_BATCH = f"""
    WITH RECURSIVE {SCORABLE_UPLOADS}, {_BATCH_SCORES_CTES}
    SELECT txn_id, upload_id, amount, memo, {_ROUNDED_SCORE_COLUMNS}, {verdict("scores.ensemble")} AS prediction
    FROM uploads JOIN scores ON txn_id = id"""

SCORE_CSV_FILES = f"WITH RECURSIVE {FILE_SCORES_CTES} FROM file_scores"

SCORECARD = f"""
    WITH RECURSIVE {REQUEST_OUTPUTS_CTES},
    alone AS (
        SELECT request_id, {", ".join(CLASSIFIERS)}, {each("0e0 AS {name}", DETECTORS)},
               0.7e0 * boost_leafwise AS ensemble, {verdict("ensemble", "threshold")} AS verdict,
               MAP {{{each("'{name}': outputs.{name}", DETECTORS)}}} AS raw_scores
        FROM outputs JOIN scorable USING (id))
    SELECT request_id, model, model_no, {rounded("lines.score")} AS score,
           {risk("lines.score")} AS risk,
           verdict, raw_scores[model] AS raw_score
    FROM ({_unpivot_scores_sql("request_id", "verdict", "raw_scores")} FROM alone) AS lines"""

EVALUATE_STORED_BUNDLE = f"""
    WITH RECURSIVE {SCORABLE_UPLOADS}, {_BATCH_SCORES_CTES},
    labelled AS (
        {_unpivot_scores_sql("is_fraud")}
        FROM uploads JOIN scores ON txn_id = id WHERE is_fraud IN (0, 1)),
    {steps("labelled", "model, model_no")}
    {outcomes("labelled", "model, model_no")}"""

UPLOAD_FEATURE_SHIFT = f"""
    WITH RECURSIVE {SCORABLE_UPLOADS}, {MODEL_OUTPUTS_CTES}
    SELECT received_at::DATE AS received_on, feature, count(*) AS n_rows, avg(value) AS mean_z,
           stddev_pop(value) AS std_z, min(value) AS min_z, max(value) AS max_z
    FROM cells JOIN uploads ON txn_id = id JOIN bundle_features USING (feature_no) GROUP BY ALL"""

SAVE_BUNDLE = """
    SELECT model_kind || '_' || translate(title, ' -+()', '___') AS artifact, model,
           (SELECT count(*) FROM bundle_nodes AS n WHERE n.model = m.model)
           + (SELECT count(*) FROM bundle_points AS p WHERE p.model = m.model)
           + (SELECT count(*) FROM bundle_features WHERE m.model = 'logistic') AS n_entries,
           (SELECT count(DISTINCT tree_no) FROM bundle_nodes AS n WHERE n.model = m.model)
               AS n_trees
    FROM bundle_models AS m
    UNION ALL
    SELECT unnest(['scaler', 'feature_cols']), NULL, count(*), 0 FROM bundle_features"""

LOAD_BUNDLE = f"""
    WITH RECURSIVE {SCORABLE_UPLOADS}, {MODEL_OUTPUTS_CTES},
    long AS (
        SELECT unnest({list(CLASSIFIERS + DETECTORS)}) AS model,
               unnest([{", ".join(CLASSIFIERS + DETECTORS)}]) AS output
        FROM outputs)
    SELECT model, model_no::INT AS model_no, model_kind, count(output) AS n_scored,
           min(output) AS min_output, avg(output) AS mean_output, max(output) AS max_output
    FROM bundle_models LEFT JOIN long USING (model) GROUP BY ALL"""

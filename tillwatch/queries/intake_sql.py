"""DuckDB SQL equivalents of the queries in :mod:`tillwatch.queries.intake`."""

from tillwatch.columns import COMPONENTS, DERIVED_FEATURES, RAW_FEATURES, external_name
from tillwatch.queries.common_sql import IS_USABLE, LOG_AMOUNT, TIME_HOUR, each

_NUMERIC_COLUMNS_SQL = ", ".join(
    f"if(well_formed, numbers[list_position(header, '{external_name(name)}')], NULL) AS {name}"
    for name in (*RAW_FEATURES, "is_fraud", *DERIVED_FEATURES)
)

CSV_RECORDS_CTES = rf"""
    lines AS (
        SELECT file_id, unnest(texts) AS line, generate_subscripts(texts, 1) - 1 AS row_no
        FROM (SELECT file_id, regexp_extract_all(
                  replace(regexp_replace(csv_text, '^' || chr(65279), ''), chr(13) || chr(10),
                      chr(10)),
                  '("[^"]*"|[^"\n])+') AS texts
              FROM csv_files)),
    split_lines AS (
        SELECT file_id, row_no, list_transform(
            regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1),
            lambda f: if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)) AS fields
        FROM lines),
    headers AS (
        SELECT csv_files.* EXCLUDE (csv_text), coalesce(fields, []) AS header
        FROM csv_files LEFT JOIN (FROM split_lines WHERE row_no = 0) USING (file_id)),
    numeric_lines AS (
        SELECT *, len(fields) = len(header) AS well_formed, list_transform(fields, lambda f:
            if(regexp_full_match(f, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
               AND isfinite(try_cast(f AS DOUBLE)), try_cast(f AS DOUBLE), NULL)) AS numbers
        FROM split_lines JOIN headers USING (file_id) WHERE row_no > 0),
    records AS (
        SELECT file_id, row_no, well_formed, header, {_NUMERIC_COLUMNS_SQL} FROM numeric_lines)"""

CHECKED_FILES_CTES = f"""{CSV_RECORDS_CTES},
    checked AS (
        SELECT *, coalesce((
            SELECT list(csv_name ORDER BY feature_no) FROM bundle_features
            WHERE NOT (list_contains(header, csv_name)
                       OR feature = 'log_amount' AND list_contains(header, 'Amount')
                       OR feature = 'time_hour' AND list_contains(header, 'Time'))), []) AS absent
        FROM headers)"""

_REQUEST_VALUE_COLUMNS = ("time_sec", "amount", *COMPONENTS)

REQUESTS_CTES = f"""
    objects AS (
        SELECT DISTINCT ON (request_id) *,
               CASE WHEN json_valid(payload) THEN if(json_type(payload) = 'OBJECT', payload, NULL)
                   END AS body
        FROM score_requests),
    request_numbers AS (
        SELECT *, list_transform(
            json_extract(body, [{each("'$.{name}'", map(external_name, _REQUEST_VALUE_COLUMNS))}]),
            lambda v: CASE WHEN coalesce(json_type(v), 'NULL') = 'NULL' THEN 0
                           WHEN json_type(v) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                               THEN try_cast(v AS DOUBLE)
                           ELSE 'nan'::DOUBLE END) AS numbers
        FROM objects),
    requests AS (
        SELECT request_id, session_id, sent_at,
               CASE WHEN body IS NULL THEN 'malformed'
                    WHEN NOT list_bool_and(list_transform(numbers, lambda n: isfinite(n)))
                        THEN 'not_a_number'
                    WHEN numbers[2] < 0 THEN 'negative_amount' ELSE 'valid' END AS status,
               coalesce(threshold, 0.5e0) AS threshold,
               {each("if(status = 'valid', numbers[{no}], NULL) AS {name}", _REQUEST_VALUE_COLUMNS)}
        FROM request_numbers)"""

READ_TRANSACTIONS = f"""
    WITH {CSV_RECORDS_CTES}
    SELECT file_id, row_no, well_formed, {", ".join(RAW_FEATURES)}, is_fraud AS class_value
    FROM records"""

LOAD_TRAINING_CSV = f"""
    WITH {CSV_RECORDS_CTES}
    SELECT file_id, row_no, row_number() OVER (ORDER BY time_sec, file_id, row_no) - 1 AS row_pos,
           {", ".join(RAW_FEATURES)}, is_fraud::INT AS is_fraud,
           {LOG_AMOUNT} AS log_amount, {TIME_HOUR} AS time_hour
    FROM records WHERE {IS_USABLE}"""

SELECT_FEATURES = f"""
    WITH {CSV_RECORDS_CTES},
    named AS (
        SELECT file_id, unnest(header || ['log_amount', 'time_hour']) AS name,
               unnest(range(len(header) + 2)) AS place
        FROM headers WHERE list_has_all(header, ['Time', 'Amount', 'Class']))
    SELECT file_id,
           (row_number() OVER (PARTITION BY file_id ORDER BY min(place)) - 1)::INT AS feature_no,
           name AS feature, any_value(bundle_features.feature_no)::INT AS bundle_feature_no
    FROM named LEFT JOIN bundle_features ON name = csv_name
    WHERE name NOT IN ('Time', 'Amount', 'Class') GROUP BY file_id, name"""

REQUIRE_FEATURES = f"""
    WITH {CHECKED_FILES_CTES}
    SELECT file_id, len(absent) = 0 AS accepted, len(absent)::INT AS n_missing,
           coalesce(array_to_string(absent, ','), '') AS missing,
           list_contains(header, 'Class') AS has_label,
           (SELECT count(*) FROM records WHERE records.file_id = checked.file_id) AS n_records
    FROM checked"""

READ_REQUESTS = f"WITH {REQUESTS_CTES} SELECT * EXCLUDE (sent_at) FROM requests"

ENGINEER_FEATURES = f"""
    SELECT DISTINCT ON (txn_id) txn_id, upload_id,
           coalesce(u.log_amount, {LOG_AMOUNT}) AS log_amount,
           coalesce(u.time_hour, {TIME_HOUR}) AS time_hour,
           u.log_amount IS NOT NULL AS log_amount_supplied,
           u.time_hour IS NOT NULL AS time_hour_supplied
    FROM upload_txns AS u"""

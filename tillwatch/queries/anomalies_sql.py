"""DuckDB reference SQL for the exact results of :mod:`tillwatch.queries.anomalies`."""

from tillwatch.columns import FEATURES
from tillwatch.queries.history_sql import PREPARED_CTES


def _neighbours_sql(query_filter: str, k: str) -> str:
    return f"""{PREPARED_CTES},
    vectors AS (
        SELECT txn_id, split, is_fraud, split = 'train' AND is_fraud = 0 AS is_normal,
               [{", ".join(FEATURES)}] AS z
        FROM prepared),
    normal AS (FROM vectors WHERE is_normal),
    closest AS (
        SELECT q.txn_id,
               min({{'distance': list_distance(q.z, p.z), 'neighbour_id': p.txn_id}}, 20) AS near
        FROM (FROM vectors WHERE {query_filter}) AS q JOIN normal AS p ON q.txn_id != p.txn_id
        GROUP BY ALL),
    neighbours AS (
        FROM (SELECT txn_id, generate_subscripts(near, 1)::INT AS place,
            unnest(near, recursive := true)
              FROM closest)
        WHERE place <= {k})"""


_DENSITIES_SQL = f"""{_neighbours_sql("is_normal OR split = 'test'", "(SELECT count(*) - 1 FROM normal)")},
    radii AS (SELECT txn_id AS neighbour_id, max(distance) AS radius FROM neighbours GROUP BY ALL),
    densities AS (
        SELECT txn_id, max(distance) AS k_distance,
               1 / (1e-10 + avg(greatest(distance, radius))) AS lrd
        FROM neighbours JOIN radii USING (neighbour_id) GROUP BY ALL)"""

NEAREST_NORMAL_ROWS = f"""
    WITH {_neighbours_sql("split = 'test'", "20")}
    SELECT txn_id, place, neighbour_id, distance FROM neighbours"""

LOF_TRAINING_DENSITIES = (
    f"WITH {_DENSITIES_SQL} FROM densities SEMI JOIN normal USING (txn_id)"
)

LOF = f"""
    WITH {_DENSITIES_SQL}
    SELECT v.txn_id, is_fraud, avg(other.lrd) / any_value(own.lrd) AS outlier_factor
    FROM vectors AS v JOIN neighbours USING (txn_id) JOIN densities AS own USING (txn_id)
    JOIN densities AS other ON other.txn_id = neighbour_id
    WHERE split = 'test' GROUP BY ALL"""

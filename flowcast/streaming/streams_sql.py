"""Reference SQL (DuckDB dialect) of the final tables the streaming jobs build from the whole member table."""

from __future__ import annotations

from ..plans.forecast_sql import CLEAN_MEMBERS_CTE, FORECAST_RECORD_UPSERT_SQL, RETURN_PERIODS_CTE

# Rows landing four days or more after their cycle are dropped before the clean-member rule.
MEMBER_INGEST_STREAM_SQL = "WITH " + CLEAN_MEMBERS_CTE.replace(
    "WHERE cycle IS NOT NULL AND vpu IS NOT NULL AND ensemble IS NOT NULL",
    "WHERE cycle IS NOT NULL AND vpu IS NOT NULL AND ensemble IS NOT NULL AND landed_at < cycle + INTERVAL 4 DAY",
) + " SELECT * FROM clean"

RECORD_UPSERT_STREAM_SQL = FORECAST_RECORD_UPSERT_SQL

LIVE_CLASSIFICATION_STREAM_SQL = (
    "WITH "
    + CLEAN_MEMBERS_CTE
    + ", "
    + RETURN_PERIODS_CTE
    + r""",
m AS (SELECT *, round_even(qout * 100, 0) / 100 AS m2 FROM clean WHERE qout IS NOT NULL)
SELECT m.cycle, m.vpu, m.ensemble, m.rivid, m.time, m.qout,
    CASE WHEN m2 >= 30000 THEN 6 WHEN m2 >= 10000 THEN 5 WHEN m2 >= 1500 THEN 4
         WHEN m2 >= 250 THEN 3 WHEN m2 >= 20 THEN 2 ELSE 1 END AS thickness,
    CASE WHEN rp.rp100 < m2 THEN 100 WHEN rp.rp50 < m2 THEN 50 WHEN rp.rp25 < m2 THEN 25
         WHEN rp.rp10 < m2 THEN 10 WHEN rp.rp5 < m2 THEN 5 WHEN rp.rp2 < m2 THEN 2 ELSE 0 END AS ret_per
FROM m LEFT JOIN rp ON rp.rivid = m.rivid
"""
)

CYCLE_ARRIVAL_STREAM_SQL = (
    "WITH "
    + CLEAN_MEMBERS_CTE
    + r""",
member AS (
    SELECT cycle, vpu, ensemble, min(landed_at) AS arrived FROM typed
    WHERE cycle IS NOT NULL AND vpu IS NOT NULL AND ensemble BETWEEN 1 AND 52 GROUP BY ALL
),
folder AS (SELECT cycle, vpu, list(ensemble) AS there, min(arrived) AS first_arrival, max(arrived) AS last FROM member GROUP BY cycle, vpu)
SELECT cycle, vpu, len(there)::INTEGER AS n_members, list_filter(range(1, 53), lambda m: NOT list_contains(there, m))::INTEGER[] AS missing,
    first_arrival, CASE WHEN len(there) = 52 THEN last END AS complete_at
FROM folder
"""
)

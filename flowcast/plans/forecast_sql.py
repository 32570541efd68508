"""Reference SQL (DuckDB dialect) of the forecast jobs, over the tables registered as views.

Each constant states in plain SQL what the job of the same name in
``forecast.py`` returns, so tests can check the Spark plans against an
independent formulation. The clean member rows are the common start of most
of them and are written once as a CTE.
"""

from __future__ import annotations

# Clean member rows: cycle, VPU and member from the file name, NaN as NULL,
# the latest delivery per key, the largest value among equal deliveries.
CLEAN_MEMBERS_CTE = r"""
parsed AS (
    SELECT
        regexp_extract(source_file, '(?:^|/)(\d{8})\.(\d{2})/Qout_(\d+)_(\d+)\.nc$', ['d', 'h', 'v', 'e']) AS p,
        rivid, time, qout, landed_at
    FROM member_flow
),
typed AS (
    SELECT
        try_strptime(p.d || p.h, '%Y%m%d%H')::TIMESTAMP AS cycle,
        TRY_CAST(p.v AS INTEGER) AS vpu,
        TRY_CAST(p.e AS INTEGER) AS ensemble,
        rivid, time,
        CASE WHEN isnan(qout::VARCHAR::DOUBLE) THEN NULL ELSE qout::DOUBLE END AS qout,
        landed_at
    FROM parsed
    WHERE p.d <> ''
),
latest AS (
    SELECT *, max(landed_at) OVER (PARTITION BY cycle, vpu, ensemble, rivid, time) AS newest
    FROM typed
    WHERE cycle IS NOT NULL AND vpu IS NOT NULL AND ensemble IS NOT NULL
),
clean AS (
    SELECT cycle, vpu, ensemble, rivid, time, max(qout) AS qout, max(landed_at) AS landed_at
    FROM latest
    WHERE landed_at = newest
    GROUP BY cycle, vpu, ensemble, rivid, time
)
"""

ENSEMBLE_MEAN_CTE = (
    CLEAN_MEMBERS_CTE
    + r""",
nces AS (
    SELECT cycle, vpu, rivid, time, avg(qout) AS qout
    FROM clean
    WHERE ensemble BETWEEN 1 AND 51
    GROUP BY cycle, vpu, rivid, time
)
"""
)

INGEST_MEMBER_FLOW_SQL = "WITH " + CLEAN_MEMBERS_CTE + " SELECT * FROM clean"

ENSEMBLE_MEAN_SQL = "WITH " + ENSEMBLE_MEAN_CTE + " SELECT * FROM nces"

RETURN_PERIODS_CTE = r"""
rp AS (
    SELECT rivid,
        CASE WHEN isnan(rp2::VARCHAR::DOUBLE) THEN NULL ELSE rp2 END AS rp2,
        CASE WHEN isnan(rp5::VARCHAR::DOUBLE) THEN NULL ELSE rp5 END AS rp5,
        CASE WHEN isnan(rp10::VARCHAR::DOUBLE) THEN NULL ELSE rp10 END AS rp10,
        CASE WHEN isnan(rp25::VARCHAR::DOUBLE) THEN NULL ELSE rp25 END AS rp25,
        CASE WHEN isnan(rp50::VARCHAR::DOUBLE) THEN NULL ELSE rp50 END AS rp50,
        CASE WHEN isnan(rp100::VARCHAR::DOUBLE) THEN NULL ELSE rp100 END AS rp100
    FROM return_periods
)
"""

MAP_STYLE_TABLE_SQL = (
    "WITH "
    + ENSEMBLE_MEAN_CTE
    + ", "
    + RETURN_PERIODS_CTE
    + r""",
t0 AS (SELECT cycle, vpu, min(time) AS t0 FROM nces GROUP BY cycle, vpu),
ten AS (
    SELECT n.cycle, n.vpu, n.rivid, n.time, round_even(n.qout * 100, 0) / 100 AS m2
    FROM nces n JOIN t0 USING (cycle, vpu)
    WHERE n.time <= t0.t0 + INTERVAL 10 DAY AND n.qout IS NOT NULL
)
SELECT
    ten.cycle, ten.vpu, ten.time AS "timestamp", ten.rivid AS comid,
    greatest(round_even(m2 * 10, 0) / 10, 0.0) AS mean,
    CASE WHEN m2 >= 30000 THEN 6 WHEN m2 >= 10000 THEN 5 WHEN m2 >= 1500 THEN 4
         WHEN m2 >= 250 THEN 3 WHEN m2 >= 20 THEN 2 ELSE 1 END AS thickness,
    CASE WHEN rp.rp100 < m2 THEN 100 WHEN rp.rp50 < m2 THEN 50 WHEN rp.rp25 < m2 THEN 25
         WHEN rp.rp10 < m2 THEN 10 WHEN rp.rp5 < m2 THEN 5 WHEN rp.rp2 < m2 THEN 2 ELSE 0 END AS ret_per
FROM ten LEFT JOIN rp ON rp.rivid = ten.rivid
"""
)

MAP_CSV_BY_TIME_SQL = (
    "WITH map AS ("
    + MAP_STYLE_TABLE_SQL
    + r""")
SELECT cycle, strftime("timestamp", '%Y-%m-%d-%H') AS file_name, comid,
    coalesce(CASE WHEN isnan(mean::VARCHAR::DOUBLE) THEN 0.0 ELSE mean END, 0.0) AS mean,
    coalesce(thickness, 0) AS thickness, coalesce(ret_per, 0) AS ret_per
FROM map
"""
)

FORECAST_WARNINGS_SQL = (
    "WITH "
    + ENSEMBLE_MEAN_CTE
    + ", "
    + RETURN_PERIODS_CTE
    + r""",
cand AS (
    SELECT n.cycle, n.vpu, n.rivid, n.time, n.qout, r.strmorder, r.lat, r.lon,
        rp.rp2, rp.rp5, rp.rp10, rp.rp25, rp.rp50, rp.rp100
    FROM nces n
    JOIN reaches r ON r.linkno = n.rivid AND r.vpucode = n.vpu AND r.strmorder >= 3
    JOIN rp ON rp.rivid = n.rivid
),
mx AS (
    SELECT *, max(qout) OVER (PARTITION BY cycle, vpu, rivid) AS mx FROM cand
),
thr AS (
    SELECT *,
        CASE WHEN rp2 <= mx THEN rp2 END AS q2,
        CASE WHEN rp5 <= mx THEN rp5 END AS q5,
        CASE WHEN rp10 <= mx THEN rp10 END AS q10,
        CASE WHEN rp25 <= mx THEN rp25 END AS q25,
        CASE WHEN rp50 <= mx THEN rp50 END AS q50,
        CASE WHEN rp100 <= mx THEN rp100 END AS q100
    FROM mx WHERE mx >= rp2
),
run AS (
    SELECT *,
        q2 AS t2,
        greatest(q2, q5) AS t5,
        greatest(q2, q5, q10) AS t10,
        greatest(q2, q5, q10, q25) AS t25,
        greatest(q2, q5, q10, q25, q50) AS t50,
        greatest(q2, q5, q10, q25, q50, q100) AS t100
    FROM thr
)
SELECT cycle, vpu, rivid AS "LINKNO", any_value(strmorder)::INTEGER AS stream_order,
    round_even(any_value(mx) * 100, 0) / 100 AS max_forecasted_flow,
    min(CASE WHEN mx >= rp2 AND qout >= t2 THEN time END) AS date_exceeds_return_period_2,
    min(CASE WHEN mx >= rp5 AND qout >= t5 THEN time END) AS date_exceeds_return_period_5,
    min(CASE WHEN mx >= rp10 AND qout >= t10 THEN time END) AS date_exceeds_return_period_10,
    min(CASE WHEN mx >= rp25 AND qout >= t25 THEN time END) AS date_exceeds_return_period_25,
    min(CASE WHEN mx >= rp50 AND qout >= t50 THEN time END) AS date_exceeds_return_period_50,
    min(CASE WHEN mx >= rp100 AND qout >= t100 THEN time END) AS date_exceeds_return_period_100,
    any_value(lat) AS lat, any_value(lon) AS lon
FROM run
GROUP BY cycle, vpu, rivid
"""
)

FORECAST_RECORD_UPSERT_SQL = (
    "WITH "
    + ENSEMBLE_MEAN_CTE
    + r""",
t0 AS (SELECT cycle, vpu, min(time) AS t0, year(min(time)) AS year FROM nces GROUP BY cycle, vpu),
tagged AS (SELECT n.*, t0.t0, t0.year FROM nces n JOIN t0 USING (cycle, vpu)),
day_one AS (
    SELECT vpu, year, rivid, time, arg_max(qout, cycle) AS qout
    FROM tagged
    WHERE qout IS NOT NULL AND time >= t0 AND time < t0 + INTERVAL 1 DAY
    GROUP BY vpu, year, rivid, time
),
reach AS (SELECT DISTINCT vpu, year, rivid FROM tagged),
grid AS (
    SELECT reach.vpu, reach.year, reach.rivid, g.time
    FROM reach, LATERAL (
        SELECT unnest(generate_series(make_timestamp(reach.year, 1, 1, 0, 0, 0),
                                      make_timestamp(reach.year, 12, 31, 21, 0, 0),
                                      INTERVAL 3 HOUR)) AS time
    ) g
)
SELECT grid.vpu, grid.year, grid.rivid, grid.time, day_one.qout
FROM grid LEFT JOIN day_one USING (vpu, year, rivid, time)
"""
)

INIT_FLOWS_SQL = (
    "WITH "
    + ENSEMBLE_MEAN_CTE
    + r""",
numbered AS (
    SELECT *,
        row_number() OVER (PARTITION BY cycle, vpu, rivid ORDER BY time) AS rn,
        count(*) OVER (PARTITION BY cycle, vpu, rivid) AS n
    FROM nces
),
ok AS (SELECT cycle, vpu FROM numbered GROUP BY cycle, vpu HAVING min(n) >= 8)
SELECT cycle, vpu, rivid, time AS state_time, qout AS qinit
FROM numbered JOIN ok USING (cycle, vpu)
WHERE rn = 8
"""
)

REACH_MAX_FLOW_SQL = (
    "WITH "
    + ENSEMBLE_MEAN_CTE
    + r""",
mx AS (SELECT cycle, vpu, rivid, max(qout) AS mx FROM nces WHERE qout IS NOT NULL GROUP BY cycle, vpu, rivid)
SELECT mx.cycle, mx.vpu, mx.rivid, round_even(mx.mx * 100, 0) / 100 AS max_flow, min(n.time) AS peak_time
FROM mx JOIN nces n ON n.cycle = mx.cycle AND n.vpu = mx.vpu AND n.rivid = mx.rivid AND n.qout = mx.mx
GROUP BY mx.cycle, mx.vpu, mx.rivid, mx.mx
"""
)

# Element i (1-based) of ``members`` is member i's flow: one slot per member 1..51.
_MEMBER_SLOTS = ", ".join(f"max(CASE WHEN ensemble = {i} THEN qout END)" for i in range(1, 52))

ENSEMBLE_STACK_SQL = (
    "WITH "
    + CLEAN_MEMBERS_CTE
    + f"""
SELECT cycle, vpu, rivid, time, [{_MEMBER_SLOTS}]::DOUBLE[] AS members
FROM clean
WHERE ensemble BETWEEN 1 AND 51
GROUP BY cycle, vpu, rivid, time
"""
)

FORECAST_CUBE_SQL = (
    "WITH "
    + CLEAN_MEMBERS_CTE
    + r""",
times AS (SELECT DISTINCT cycle, vpu, time FROM clean),
members AS (SELECT DISTINCT cycle, vpu, ensemble FROM clean),
reach AS (SELECT DISTINCT cycle, vpu, rivid FROM clean),
grid AS (
    SELECT reach.cycle, reach.vpu, reach.rivid, members.ensemble, times.time
    FROM reach JOIN members USING (cycle, vpu) JOIN times USING (cycle, vpu)
)
SELECT grid.cycle, grid.vpu, grid.rivid, grid.ensemble, grid.time, clean.qout
FROM grid LEFT JOIN clean USING (cycle, vpu, rivid, ensemble, time)
"""
)

SIM_LENGTH_SQL = (
    "WITH "
    + CLEAN_MEMBERS_CTE
    + r"""
SELECT cycle, vpu, ensemble, count(DISTINCT time)::BIGINT AS n_steps,
    CASE WHEN ensemble < 52 THEN 10800 ELSE 3600 END AS step_seconds,
    (count(DISTINCT time) * CASE WHEN ensemble < 52 THEN 10800 ELSE 3600 END)::BIGINT AS total_seconds
FROM clean
GROUP BY cycle, vpu, ensemble
"""
)

TIME_AXIS_VALID_SQL = r"""
WITH t AS (SELECT DISTINCT source_file, time FROM member_flow),
n AS (SELECT source_file, time, row_number() OVER (PARTITION BY source_file ORDER BY time) AS rn FROM t),
two AS (
    SELECT source_file,
        min(CASE WHEN rn = 1 THEN time END) AS first_time,
        min(CASE WHEN rn = 2 THEN time END) AS second_time
    FROM n GROUP BY source_file
)
SELECT source_file, first_time,
    (epoch(second_time) - epoch(first_time))::BIGINT AS step_seconds,
    coalesce(second_time > first_time, false) AS valid
FROM two
"""

MISSING_FLOW_STEPS_SQL = (
    "WITH "
    + CLEAN_MEMBERS_CTE
    + r""",
members AS (SELECT DISTINCT cycle, vpu, ensemble FROM clean),
reach AS (SELECT DISTINCT cycle, vpu, rivid FROM clean),
expected AS (
    SELECT m.cycle, m.vpu, m.ensemble, r.rivid, m.cycle + to_hours(h) AS time
    FROM members m
    JOIN reach r USING (cycle, vpu),
    LATERAL (
        SELECT unnest(CASE WHEN m.ensemble < 52 THEN generate_series(3, 360, 3) ELSE generate_series(1, 240, 1) END) AS h
    ) s
)
SELECT e.cycle, e.vpu, e.ensemble, e.rivid, e.time
FROM expected e ANTI JOIN clean c USING (cycle, vpu, ensemble, rivid, time)
"""
)

ADD_LAT_LON_Z_SQL = (
    "WITH "
    + CLEAN_MEMBERS_CTE
    + r""",
fr AS (SELECT DISTINCT vpu, rivid FROM clean)
SELECT fr.vpu, fr.rivid, r.lat, r.lon, r.elevation AS z
FROM fr JOIN reaches r ON r.linkno = fr.rivid
"""
)

UNMATCHED_FLOW_REACHES_SQL = (
    "WITH "
    + CLEAN_MEMBERS_CTE
    + r""",
fr AS (SELECT DISTINCT vpu, rivid FROM clean)
SELECT DISTINCT vpu, rivid, 'flow_only' AS side FROM fr WHERE rivid NOT IN (SELECT rivid FROM connectivity)
UNION ALL
SELECT DISTINCT vpu, rivid, 'network_only' AS side FROM connectivity WHERE rivid NOT IN (SELECT rivid FROM fr)
"""
)

MEMBER_QUARANTINE_SQL = r"""
SELECT source_file, rivid, time, qout, landed_at FROM member_flow
WHERE NOT regexp_matches(source_file, '(?:^|/)(\d{8})\.(\d{2})/Qout_(\d+)_(\d+)\.nc$')
   OR try_strptime(regexp_extract(source_file, '(\d{8}\.\d{2})/Qout_\d+_\d+\.nc$', 1), '%Y%m%d.%H') IS NULL
"""

SHORT_STATE_SERIES_SQL = (
    "WITH "
    + ENSEMBLE_MEAN_CTE
    + r""",
per_reach AS (SELECT cycle, vpu, rivid, count(*) AS n FROM nces GROUP BY cycle, vpu, rivid)
SELECT cycle, vpu, min(n) AS min_steps, count(*) FILTER (WHERE n <= 7) AS short_reaches
FROM per_reach GROUP BY cycle, vpu HAVING min(n) <= 7
"""
)

REACH_FORECASTS_SQL = (
    "WITH "
    + CLEAN_MEMBERS_CTE
    + r""",
asked AS (SELECT DISTINCT comid FROM gauges ORDER BY comid DESC LIMIT 10)
SELECT cycle, vpu, ensemble, rivid, time, qout FROM clean WHERE rivid IN (SELECT comid FROM asked)
"""
)

REACHES_WITHOUT_FORECAST_SQL = r"""
SELECT comid AS rivid FROM (SELECT DISTINCT comid FROM gauges ORDER BY comid DESC LIMIT 10)
WHERE comid NOT IN (SELECT rivid FROM member_flow)
"""

"""Reference SQL (DuckDB dialect) of the network, forcing and gauge jobs in ``network.py``.

The gauge window (2025-10-01 .. 2025-12-31) and the cubic-feet factor are
written into the statements.
"""

from __future__ import annotations

from .forecast_sql import CLEAN_MEMBERS_CTE

NETWORK_PROFILE_SQL = r"""
WITH a AS (SELECT vpu, count(*) AS n_connect, max(n_up) AS max_n_up FROM connectivity GROUP BY vpu),
b AS (SELECT vpucode AS vpu, count(*) AS n_basin FROM reaches GROUP BY vpucode)
SELECT coalesce(a.vpu, b.vpu) AS vpu, coalesce(a.n_connect, 0)::BIGINT AS n_connect,
    coalesce(a.max_n_up, 0)::INTEGER AS max_n_up, coalesce(b.n_basin, 0)::BIGINT AS n_basin, 0::BIGINT AS n_forcing
FROM a FULL OUTER JOIN b ON a.vpu = b.vpu
"""

REACH_EXTENT_SQL = r"""
SELECT vpucode AS vpu, min(lat) AS min_lat, max(lat) AS max_lat, min(lon) AS min_lon, max(lon) AS max_lon,
    min(elevation) AS min_elevation, max(elevation) AS max_elevation
FROM reaches GROUP BY vpucode
"""

# Runoff rows with cycle and member from the file name, NaN as NULL, and the
# increment since the previous present step of the same cell and member.
INCREMENTS_CTE = r"""
named AS (
    SELECT
        try_strptime(replace(regexp_extract(source_file, '(?:^|/)(\d{8}\.\d{2})/[^/]+$', 1), '.', ''), '%Y%m%d%H')::TIMESTAMP AS cycle,
        regexp_extract(source_file, '[^/]+$') AS name,
        cell_id, step_h,
        CASE WHEN isnan(ro::VARCHAR::DOUBLE) THEN NULL ELSE ro::DOUBLE END AS ro
    FROM runoff
),
rows AS (
    SELECT cycle,
        TRY_CAST(CASE WHEN ends_with(name, '.205.runoff.grib.runoff.netcdf') THEN split_part(name, '.', 3)
                      ELSE split_part(name, '.', 1) END AS INTEGER) AS ensemble,
        cell_id, step_h, ro
    FROM named
),
inc AS (
    SELECT cycle, ensemble, cell_id, step_h,
        lag(step_h) OVER w AS prev_step_h,
        ro - lag(ro) OVER w AS increment
    FROM rows
    WINDOW w AS (PARTITION BY cycle, ensemble, cell_id ORDER BY step_h)
)
"""

DEACCUMULATE_RUNOFF_SQL = (
    "WITH "
    + INCREMENTS_CTE
    + r"""
SELECT cycle, ensemble, cell_id, step_h::INTEGER AS step_h, prev_step_h::INTEGER AS prev_step_h, increment
FROM inc WHERE prev_step_h IS NOT NULL
"""
)

INFLOW_FROM_RUNOFF_SQL = (
    "WITH "
    + INCREMENTS_CTE
    + r"""
SELECT inc.cycle, inc.ensemble, w.rivid, inc.step_h::INTEGER AS step_h, sum(inc.increment * w.area_sqm) AS inflow_m3
FROM inc JOIN (SELECT DISTINCT rivid, cell_id, area_sqm FROM weights) w ON w.cell_id = inc.cell_id
WHERE inc.prev_step_h IS NOT NULL
GROUP BY inc.cycle, inc.ensemble, w.rivid, inc.step_h
"""
)

# Expected forcing steps: members 1..51 at 0..144 by 3 and 150..360 by 6,
# member 52 at 0..90 by 1, 93..144 by 3 and 150..240 by 6.
MISSING_MEMBER_STEPS_SQL = (
    "WITH "
    + INCREMENTS_CTE
    + r""",
cycles AS (SELECT DISTINCT cycle FROM rows),
ens_steps AS (
    SELECT unnest(generate_series(0, 144, 3)) AS step_h UNION ALL SELECT unnest(generate_series(150, 360, 6))
),
hres_steps AS (
    SELECT unnest(generate_series(0, 90, 1)) AS step_h UNION ALL SELECT unnest(generate_series(93, 144, 3))
    UNION ALL SELECT unnest(generate_series(150, 240, 6))
),
expected AS (
    SELECT cycles.cycle, m.ensemble, s.step_h
    FROM cycles, (SELECT unnest(generate_series(1, 51)) AS ensemble) m, ens_steps s
    UNION ALL
    SELECT cycles.cycle, 52 AS ensemble, s.step_h FROM cycles, hres_steps s
),
present AS (SELECT DISTINCT cycle, ensemble, step_h FROM rows),
members AS (SELECT DISTINCT cycle, ensemble FROM rows)
SELECT e.cycle, e.ensemble::INTEGER AS ensemble, e.step_h::INTEGER AS step_h,
    NOT EXISTS (SELECT 1 FROM members m WHERE m.cycle = e.cycle AND m.ensemble = e.ensemble) AS member_missing
FROM expected e
WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.cycle = e.cycle AND p.ensemble = e.ensemble AND p.step_h = e.step_h)
"""
)

# Gauge ids of seven characters lost their leading zero.
GAUGE_IDS_CTE = r"""
stations AS (
    SELECT comid, CASE WHEN length(gage_id) = 7 THEN '0' || gage_id ELSE gage_id END AS station_id FROM gauges
),
sites AS (SELECT DISTINCT split_part(series_name, ':', 2) AS site FROM gauge_values)
"""

GAUGE_TO_REACH_SQL = (
    "WITH "
    + GAUGE_IDS_CTE
    + r"""
SELECT sites.site, stations.comid, stations.station_id
FROM sites LEFT JOIN stations ON TRY_CAST(stations.station_id AS HUGEINT) = TRY_CAST(sites.site AS HUGEINT)
"""
)

GAUGE_DAILY_MATRIX_SQL = (
    "WITH "
    + GAUGE_IDS_CTE
    + r""",
vals AS (
    SELECT split_part(series_name, ':', 2) AS site, CAST(substr(date_time, 1, 10) AS DATE) AS date,
        CASE WHEN value = '' THEN NULL ELSE CAST(value AS DOUBLE) / 35.3146667 END AS flow_cms
    FROM gauge_values
),
win AS (SELECT * FROM vals WHERE flow_cms IS NOT NULL AND date BETWEEN DATE '2025-10-01' AND DATE '2025-12-31'),
matched AS (
    SELECT stations.comid, win.date, win.flow_cms, win.site
    FROM win JOIN stations ON TRY_CAST(stations.station_id AS HUGEINT) = TRY_CAST(win.site AS HUGEINT)
),
complete AS (SELECT comid, site FROM matched GROUP BY comid, site HAVING count(*) = 92)
SELECT matched.date, matched.comid, matched.flow_cms
FROM matched JOIN complete USING (comid, site)
"""
)

UNMATCHED_GAUGE_SERIES_SQL = (
    "WITH m AS ("
    + GAUGE_TO_REACH_SQL
    + r""")
SELECT site FROM m WHERE comid IS NULL
"""
)

FORCING_ID_PROFILE_SQL = r"""
WITH listed AS (
    SELECT vpu, rivid, count(*) FILTER (WHERE list_name = 'for_tot') AS tot, count(*) FILTER (WHERE list_name = 'for_use') AS used
    FROM forcing_ids GROUP BY vpu, rivid
),
counts AS (
    SELECT vpu, sum(tot) AS n_tot, sum(used) AS n_use, count(*) FILTER (WHERE used > 0 AND tot = 0) AS n_not_available,
        count(*) FILTER (WHERE tot + used > 0 AND NOT EXISTS (FROM connectivity c WHERE c.vpu = l.vpu AND c.rivid = l.rivid)) AS n_not_in_network
    FROM listed l GROUP BY vpu
)
SELECT vpu, coalesce(n_tot, 0)::BIGINT AS n_for_tot, coalesce(n_use, 0)::BIGINT AS n_for_use,
    coalesce(n_not_available, 0)::BIGINT AS n_not_available, coalesce(n_not_in_network, 0)::BIGINT AS n_not_in_network
FROM (SELECT vpu FROM forcing_ids UNION SELECT vpu FROM connectivity) LEFT JOIN counts USING (vpu)
"""

WATER_BALANCE_SQL = (
    "WITH "
    + INCREMENTS_CTE
    + ", "
    + CLEAN_MEMBERS_CTE.replace("parsed AS", "member_parts AS").replace("FROM parsed", "FROM member_parts")
    + r""",
inflow AS (
    SELECT inc.cycle, inc.ensemble, w.rivid, sum(inc.increment * w.area_sqm) AS m3
    FROM inc JOIN (SELECT DISTINCT rivid, cell_id, area_sqm FROM weights) w ON w.cell_id = inc.cell_id
    WHERE inc.prev_step_h IS NOT NULL AND inc.increment IS NOT NULL GROUP BY ALL
),
entered AS (SELECT cycle, vpu, ensemble, sum(m3) AS runoff_m3 FROM inflow JOIN (SELECT DISTINCT vpu, rivid FROM weights) USING (rivid) GROUP BY ALL),
outlet AS (
    SELECT DISTINCT vpu, rivid FROM connectivity c
    WHERE down_id = 0 OR NOT EXISTS (FROM connectivity d WHERE d.vpu = c.vpu AND d.rivid = c.down_id)
),
flow_out AS (
    SELECT cycle, vpu, ensemble, sum(qout * CASE WHEN ensemble < 52 THEN 10800 ELSE 3600 END) AS outflow_m3
    FROM clean SEMI JOIN outlet USING (vpu, rivid) WHERE qout IS NOT NULL GROUP BY ALL
)
SELECT cycle, vpu, ensemble, runoff_m3, outflow_m3, outflow_m3 / nullif(runoff_m3, 0) AS ratio
FROM entered JOIN flow_out USING (cycle, vpu, ensemble)
"""
)

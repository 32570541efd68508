"""Reference SQL (DuckDB dialect) of the history and calendar jobs in ``history.py``.

The parameters the jobs use (season date, window, zone, slice bounds, bin
width, calendar patterns) are written into the statements.
"""

from __future__ import annotations

# History rows once, NaN as NULL, flow as double.
UNIQUE_HISTORY_CTE = r"""
hist AS (
    SELECT DISTINCT rivid, time, CASE WHEN isnan(qout::VARCHAR::DOUBLE) THEN NULL ELSE qout::DOUBLE END AS qout
    FROM hist_flow
)
"""

# Day of year 152 is 1 June 2026; the season is days 149..154, with day numbers
# after 29 February lowered by one in leap years.
SEASONAL_INITIAL_STATE_SQL = (
    "WITH "
    + UNIQUE_HISTORY_CTE
    + r""",
days AS (
    SELECT rivid, qout,
        CASE WHEN (year(time) % 4 = 0 AND (year(time) % 100 <> 0 OR year(time) % 400 = 0)) AND dayofyear(time) > 60
             THEN dayofyear(time) - 1 ELSE dayofyear(time) END AS y
    FROM hist WHERE qout IS NOT NULL
),
season AS (SELECT rivid, avg(qout) AS q FROM days WHERE y >= 152 - 3 AND y < 152 + 3 GROUP BY rivid)
SELECT c.vpu, c.pos, c.rivid, coalesce(season.q, 0.0) AS qinit
FROM connectivity c LEFT JOIN season USING (rivid)
"""
)

STATE_AT_SQL = (
    "WITH "
    + UNIQUE_HISTORY_CTE
    + r""",
last AS (SELECT rivid, arg_max(qout, time) AS q, true AS has FROM hist GROUP BY rivid)
SELECT c.vpu, c.pos, c.rivid, CASE WHEN last.has IS NULL THEN 0.0 ELSE last.q END AS qinit
FROM connectivity c LEFT JOIN last USING (rivid)
"""
)

STATE_AT_TIME_SQL = (
    "WITH "
    + UNIQUE_HISTORY_CTE
    + r""",
"at" AS (SELECT rivid, qout AS q, true AS has FROM hist WHERE time = TIMESTAMP '2025-12-31 00:00:00')
SELECT c.vpu, c.pos, c.rivid, CASE WHEN "at".has IS NULL THEN 0.0 ELSE "at".q END AS qinit
FROM connectivity c LEFT JOIN "at" USING (rivid)
"""
)

SELECT_REACHES_WINDOW_SQL = (
    "WITH "
    + UNIQUE_HISTORY_CTE
    + r""",
local AS (
    SELECT rivid, timezone('America/Chicago', time::TIMESTAMPTZ) AS local_time, qout
    FROM hist WHERE rivid IN (SELECT comid FROM gauges)
)
SELECT rivid, local_time, qout FROM local
WHERE local_time BETWEEN TIMESTAMP '2025-03-01 00:00:00' AND TIMESTAMP '2025-11-30 00:00:00'
"""
)

MISSING_REACH_IDS_SQL = r"""
SELECT DISTINCT comid AS rivid FROM gauges WHERE comid NOT IN (SELECT rivid FROM hist_flow)
"""

TIME_INDEX_SLICE_SQL = (
    "WITH "
    + UNIQUE_HISTORY_CTE
    + r""",
axis AS (SELECT time, (row_number() OVER (ORDER BY time) - 1)::INTEGER AS k FROM (SELECT DISTINCT time FROM hist_flow))
SELECT hist.rivid, hist.time, axis.k AS time_index, hist.qout
FROM hist JOIN axis USING (time)
WHERE axis.k >= 100 AND axis.k < 400
"""
)

# Five-day bins from midnight of the first day of the whole history, maxima.
RESAMPLE_FLOW_SQL = (
    "WITH "
    + UNIQUE_HISTORY_CTE
    + r""",
span AS (SELECT date_trunc('day', min(time)) AS origin, max(time) AS last FROM hist_flow),
binned AS (
    SELECT hist.rivid,
        span.origin + to_days((5 * floor((epoch(hist.time) - epoch(span.origin)) / 432000))::INTEGER) AS bin_start,
        hist.qout
    FROM hist, span
),
agg AS (SELECT rivid, bin_start, max(qout) AS qout FROM binned GROUP BY rivid, bin_start),
bins AS (SELECT unnest(generate_series(span.origin, span.last, INTERVAL 5 DAY)) AS bin_start FROM span),
reach AS (SELECT DISTINCT rivid FROM hist_flow)
SELECT reach.rivid, bins.bin_start, agg.qout
FROM reach CROSS JOIN bins LEFT JOIN agg ON agg.rivid = reach.rivid AND agg.bin_start = bins.bin_start
"""
)


def _shortest_float32_text(x: str) -> str:
    """Positional text of a single-precision value with the fewest decimals that read back to it."""
    cases = [f"WHEN printf('%.0f', {x}::DOUBLE)::FLOAT = {x} THEN printf('%.1f', {x}::DOUBLE)"]
    cases += [f"WHEN printf('%.{d}f', {x}::DOUBLE)::FLOAT = {x} THEN printf('%.{d}f', {x}::DOUBLE)" for d in range(1, 16)]
    return "CASE " + " ".join(cases) + f" ELSE {x}::VARCHAR END"


EXPORT_SERIES_CSV_SQL = r"""
WITH rows AS (SELECT DISTINCT rivid, time, qout FROM hist_flow),
shape AS (SELECT rivid, bool_and(time = date_trunc('day', time)) AS daily FROM rows GROUP BY rivid)
SELECT rows.rivid,
    (row_number() OVER (PARTITION BY rows.rivid ORDER BY rows.time))::INTEGER AS line_no,
    CASE WHEN shape.daily THEN strftime(rows.time, '%Y-%m-%d') ELSE strftime(rows.time, '%Y-%m-%d %H:%M:%S') END
        || ',' || CASE WHEN rows.qout IS NULL OR isnan(rows.qout::VARCHAR::DOUBLE) THEN '' ELSE """ + _shortest_float32_text("rows.qout") + r""" END AS line
FROM rows JOIN shape USING (rivid)
"""

YEAR_GRID_SQL = r"""
WITH years AS (SELECT DISTINCT year(time) AS year FROM hist_flow),
steps AS (
    SELECT year, unnest(generate_series(0,
        CASE WHEN year % 4 = 0 AND (year % 100 <> 0 OR year % 400 = 0) THEN 2927 ELSE 2919 END)) AS i
    FROM years
)
SELECT year::INTEGER AS year, i::INTEGER AS i, make_timestamp(year, 1, 1, 0, 0, 0) + to_hours(3 * i) AS time,
    (3 * i)::INTEGER AS offset_hours
FROM steps
"""

# First and last day of every month, Mondays and Thursdays, "at" 00:00 and 12:00,
# from six hours after the first history time up to the last one (excluded).
CALENDAR_SEQUENCE_SQL = r"""
WITH span AS (SELECT min(time) + INTERVAL 6 HOUR AS start, max(time) AS stop FROM hist_flow),
days AS (SELECT unnest(generate_series(date_trunc('day', start), stop, INTERVAL 1 DAY)) AS day FROM span),
cand AS (
    SELECT day + t AS "at" FROM days, (VALUES (INTERVAL 0 HOUR), (INTERVAL 12 HOUR)) v(t)
    WHERE dayofmonth(day) = 1 OR day::DATE = last_day(day::DATE) OR isodow(day) IN (1, 4)
)
SELECT (row_number() OVER (ORDER BY "at"))::INTEGER AS seq, "at"
FROM cand, span WHERE "at" >= span.start AND "at" < span.stop
"""

CALENDAR_RANGE_SQL = r"""
WITH span AS (SELECT min(time) AS start, max(time) AS stop FROM hist_flow),
days AS (SELECT unnest(generate_series(date_trunc('day', start), stop, INTERVAL 1 DAY)) AS day FROM span),
cand AS (SELECT day AS "at" FROM days WHERE day::DATE = last_day(day::DATE))
SELECT (row_number() OVER (ORDER BY "at"))::INTEGER AS seq, "at"
FROM cand, span WHERE "at" >= span.start AND "at" <= span.stop
"""

DATE_RANGE_SQL = r"""
WITH span AS (SELECT min(time) AS start, max(time) AS stop FROM hist_flow),
vals AS (SELECT unnest(generate_series(start, stop, INTERVAL 6 HOUR)) AS "at", stop FROM span)
SELECT (row_number() OVER (ORDER BY "at") - 1)::INTEGER AS k, "at" FROM vals WHERE "at" < stop
"""

DATE_RANGE_BACKWARD_SQL = r"""
WITH span AS (SELECT min(time) AS stop, max(time) AS start FROM hist_flow),
vals AS (SELECT unnest(generate_series(start, stop, -INTERVAL 1 DAY)) AS "at", stop FROM span)
SELECT (row_number() OVER (ORDER BY "at" DESC) - 1)::INTEGER AS k, "at" FROM vals WHERE "at" > stop
"""

NAMED_SEQUENCES_SQL = r"""
WITH span AS (SELECT min(time) AS start, max(time) AS stop FROM hist_flow),
days AS (SELECT unnest(generate_series(date_trunc('day', start), stop, INTERVAL 1 DAY)) AS "at" FROM span),
kinds AS (
    SELECT 'hindcast' AS kind, "at" FROM days WHERE isodow("at") IN (1, 4)
    UNION ALL
    SELECT 'seasonal' AS kind, "at" FROM days WHERE dayofmonth("at") = 1
)
SELECT kind, (row_number() OVER (PARTITION BY kind ORDER BY "at"))::INTEGER AS seq, "at"
FROM kinds, span WHERE "at" >= span.start AND "at" < span.stop
"""

# Seven contiguous groups of the network-ordered reaches; bounds rounded half to even.
PARTITION_RANGES_SQL = r"""
WITH items AS (SELECT rivid, row_number() OVER (ORDER BY vpu, pos) - 1 AS i FROM connectivity),
n AS (SELECT count(*)::DOUBLE / 7 AS d FROM connectivity),
groups AS (SELECT unnest(generate_series(0, 6)) AS g)
SELECT items.rivid, items.i::BIGINT AS item_index, groups.g::INTEGER AS grp
FROM items, n, groups
WHERE round_even(n.d * groups.g, 0) <= items.i AND items.i < round_even(n.d * (groups.g + 1), 0)
"""


EXPORT_XYS_SQL = r"""
WITH rows AS (SELECT DISTINCT rivid, time, qout FROM hist_flow),
numbered AS (
    SELECT rivid, time, qout, row_number() OVER (PARTITION BY rivid ORDER BY time) AS k, count(*) OVER (PARTITION BY rivid) AS n
    FROM rows
)
SELECT rivid, 1 AS line_no, 'XYS ' || rivid || ' ' || count(*) || ' "RAPID_TO_GSSHA_' || rivid || '"' AS line
FROM rows GROUP BY rivid
UNION ALL
SELECT rivid, (k + 1)::INTEGER AS line_no,
    '"' || strftime(time, '%m/%d/%Y %I:%M:%S %p') || '" '
        || CASE WHEN qout IS NULL OR isnan(qout::VARCHAR::DOUBLE) THEN 'nan' ELSE printf('%.5f', qout::DOUBLE) END AS line
FROM numbered
"""

# Connection list: network reaches with history, in ``pos`` order; times: the
# history times of December 2025; a VPU with a missing cell gets no lines.
EXPORT_IHG_SQL = r"""
WITH hist AS (SELECT DISTINCT rivid, time, qout FROM hist_flow),
conn AS (
    SELECT vpu, pos, rivid, (row_number() OVER (PARTITION BY vpu ORDER BY pos) - 1) AS k
    FROM connectivity WHERE rivid IN (SELECT rivid FROM hist_flow)
),
times AS (
    SELECT DISTINCT time FROM hist_flow
    WHERE time >= TIMESTAMP '2025-12-01 00:00:00' AND time < TIMESTAMP '2026-01-01 00:00:00'
),
cells AS (
    SELECT conn.vpu, conn.k, times.time, hist.qout, hist.rivid IS NOT NULL AS present
    FROM conn CROSS JOIN times LEFT JOIN hist ON hist.rivid = conn.rivid AND hist.time = times.time
),
good AS (SELECT vpu FROM cells GROUP BY vpu HAVING bool_and(present)),
n AS (SELECT vpu, count(*) AS n FROM conn WHERE vpu IN (SELECT vpu FROM good) GROUP BY vpu),
nt AS (SELECT count(*) AS t FROM times),
lines AS (
    SELECT vpu, 1 AS line_no, 'NUMPT ' || n AS line FROM n
    UNION ALL
    SELECT conn.vpu, conn.k + 2, 'POINT 0 ' || conn.pos || ' 0.0' FROM conn JOIN n USING (vpu)
    UNION ALL
    SELECT n.vpu, n.n + 2, 'NRPDS ' || nt.t FROM n, nt
    UNION ALL
    SELECT cells.vpu, n.n + 2 + dense_rank() OVER (PARTITION BY cells.vpu ORDER BY cells.time),
        'INPUT ' || strftime(cells.time, '%Y %m %d %H %M') || ' '
            || string_agg(CASE WHEN cells.qout IS NULL OR isnan(cells.qout::VARCHAR::DOUBLE) THEN 'nan'
                               ELSE printf('%.5f', cells.qout::DOUBLE) END, ' ' ORDER BY cells.k)
    FROM cells JOIN n USING (vpu)
    GROUP BY cells.vpu, cells.time, n.n
)
SELECT vpu, line_no::INTEGER AS line_no, line FROM lines
"""

_USABLE = r"""
WITH usable AS (
    SELECT * FROM (SELECT DISTINCT rivid, time, CASE WHEN isnan(qout::VARCHAR::DOUBLE) THEN NULL ELSE qout::DOUBLE END AS qout FROM hist_flow) WHERE qout IS NOT NULL
)
"""

FLOOD_EVENTS_SQL = _USABLE + r""",
rows AS (
    SELECT u.rivid, u.time, u.qout, r.rp2, r.rp5, r.rp10, r.rp25, r.rp50, r.rp100,
        sum((u.qout < r.rp2)::INTEGER) OVER (PARTITION BY u.rivid ORDER BY u.time) AS event
    FROM usable u JOIN return_periods r USING (rivid) WHERE r.rp2 IS NOT NULL AND NOT isnan(r.rp2::VARCHAR::DOUBLE)
),
events AS (
    SELECT rivid, min(time) AS start_time, max(time) AS end_time, count(*)::INTEGER AS n_days, max(qout) AS peak, sum(qout) * 86400 AS volume_m3,
        any_value([rp2, rp5, rp10, rp25, rp50, rp100]::VARCHAR[]::DOUBLE[]) AS rp
    FROM rows WHERE qout >= rp2 GROUP BY rivid, event
)
SELECT rivid, start_time, end_time, n_days, peak,
    (SELECT min(time) FROM usable u WHERE u.rivid = e.rivid AND u.time BETWEEN start_time AND end_time AND u.qout = peak) AS peak_time, volume_m3,
    CASE WHEN NOT isnan(rp[6]) AND rp[6] <= peak THEN 100 WHEN NOT isnan(rp[5]) AND rp[5] <= peak THEN 50 WHEN NOT isnan(rp[4]) AND rp[4] <= peak THEN 25
         WHEN NOT isnan(rp[3]) AND rp[3] <= peak THEN 10 WHEN NOT isnan(rp[2]) AND rp[2] <= peak THEN 5 ELSE 2 END::INTEGER AS return_period
FROM events e
"""

MONTHLY_FLOW_RANK_SQL = _USABLE + r""",
months AS (SELECT rivid, date_trunc('month', time)::DATE AS month_start, avg(qout) AS flow_mean FROM usable GROUP BY ALL)
SELECT rivid, month_start, flow_mean, (count(*) OVER same)::INTEGER AS n_years, median(flow_mean) OVER same AS normal,
    rank() OVER (PARTITION BY rivid, month(month_start) ORDER BY flow_mean) / (count(*) OVER same + 1) AS percentile
FROM months WINDOW same AS (PARTITION BY rivid, month(month_start))
"""

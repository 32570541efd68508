"""Reference SQL (DuckDB dialect) of the file-listing jobs in ``listing.py``.

The work-list cycle (20260606.00), the default retrieval date (2026-05-01),
the retention day (2026-06-06) and the hindcast days (Monday and Thursday at
00:00) are written into the statements.
"""

from __future__ import annotations

VPU_FOLDERS_CTE = r"""
folders AS (
    SELECT DISTINCT split_part(path, '/', 2) AS vpu_dir
    FROM file_listing
    WHERE is_dir AND regexp_full_match(path, 'rapid_input/[^/]+') AND regexp_matches(split_part(path, '/', 2), '[0-9]{3}')
)
"""

FOLDER_FILES_CTE = r"""
files AS (
    SELECT split_part(path, '/', 2) AS vpu_dir, split_part(path, '/', 3) AS name, path
    FROM file_listing
    WHERE NOT is_dir AND regexp_full_match(path, 'rapid_input/[^/]+/[^/]+')
)
"""

FORCING_CYCLES_CTE = r"""
cycles AS (
    SELECT DISTINCT try_strptime(replace(regexp_extract(split_part(path, '/', 2), '\d{8}\.\d{2}'), '.', ''), '%Y%m%d%H')::TIMESTAMP AS cycle
    FROM file_listing
    WHERE is_dir AND regexp_full_match(path, 'forcing/[^/]+') AND regexp_matches(split_part(path, '/', 2), '\d{8}\.\d{2}')
)
"""

RUNOFF_MEMBERS_CTE = r"""
runoff_files AS (
    SELECT path, regexp_extract(path, '[^/]+$') AS name FROM file_listing WHERE NOT is_dir AND starts_with(path, 'forcing/')
),
members AS (
    SELECT path,
        TRY_CAST(CASE WHEN ends_with(name, '.205.runoff.grib.runoff.netcdf') THEN split_part(name, '.', 3)
                      ELSE split_part(name, '.', 1) END AS INTEGER) AS ensemble
    FROM runoff_files
    WHERE ends_with(name, '.runoff.nc') OR ends_with(name, '.205.runoff.grib.runoff.netcdf')
)
"""

VALID_VPUS_SQL = "WITH " + VPU_FOLDERS_CTE + " SELECT vpu_dir FROM folders"

PARSE_MEMBER_NUMBER_SQL = "WITH " + RUNOFF_MEMBERS_CTE + " SELECT path, ensemble FROM members"

PARSE_CYCLE_SQL = r"""
WITH d AS (
    SELECT path, regexp_extract(regexp_extract(path, '[^/]+$'), '\d{8}\.\d{2}') AS tag
    FROM file_listing
    WHERE is_dir AND regexp_full_match(path, '(forcing|outputs)/[^/]+')
)
SELECT path, tag AS cycle_tag, try_strptime(replace(tag, '.', ''), '%Y%m%d%H')::TIMESTAMP AS cycle
FROM d WHERE tag <> ''
"""

# Input roles of a VPU folder: role, case-insensitive pattern searched in the file name, required.
_ROLES = (
    ("connect", r"rapid_connect\.csv", True),
    ("basin_ids", r"riv_bas_id.*?\.csv", True),
    ("lat_lon_z", r"comid_lat_lon_z.*?\.csv", True),
    ("weights", r"weight_ifs_48r1.*?\.csv", True),
    ("k", r"k\.csv", True),
    ("x", r"x\.csv", True),
    ("qfor", r"qfor\.csv", False),
    ("for_tot_id", r"for_tot_id\.csv", False),
    ("for_use_id", r"for_use_id\.csv", False),
)
_ROLE_ROWS = ", ".join(f"('{r}', '{p}', {str(q).lower()})" for r, p, q in _ROLES)

PICK_INPUTS_SQL = (
    "WITH "
    + VPU_FOLDERS_CTE
    + ", "
    + FOLDER_FILES_CTE
    + f""",
roles AS (SELECT * FROM (VALUES {_ROLE_ROWS}) v(role, pattern, required)),
picked AS (
    SELECT folders.vpu_dir, roles.role, roles.required,
        (SELECT min(files.path) FROM files
         WHERE files.vpu_dir = folders.vpu_dir AND regexp_matches(files.name, roles.pattern, 'i')) AS path
    FROM folders CROSS JOIN roles
)
SELECT vpu_dir, role, path, required, NOT (required AND path IS NULL) AS ok FROM picked
"""
)

MEMBER_CATALOG_SQL = r"""
WITH f AS (
    SELECT regexp_extract(path, '^outputs/((\d{8})\.(\d{2}))/Qout_(\d+)_52\.nc$', ['tag', 'd', 'h', 'v']) AS p
    FROM file_listing
    WHERE NOT is_dir AND regexp_full_match(path, 'outputs/\d{8}\.\d{2}/Qout_\d+_52\.nc')
)
SELECT try_strptime(p.d || p.h, '%Y%m%d%H')::TIMESTAMP AS cycle, TRY_CAST(p.v AS INTEGER) AS vpu,
    min('outputs/' || p.tag || '/Qout_' || p.v || '.nc') AS expected_file
FROM f GROUP BY 1, 2
"""

WORK_LIST_SQL = (
    "WITH "
    + VPU_FOLDERS_CTE
    + ", "
    + RUNOFF_MEMBERS_CTE
    + r""",
cycle_members AS (SELECT * FROM members WHERE starts_with(path, 'forcing/20260606.00/'))
SELECT 'job_' || folders.vpu_dir || '_' || cycle_members.ensemble AS job_id,
    folders.vpu_dir, cycle_members.ensemble, cycle_members.path AS runoff_file,
    'outputs/20260606.00/Qout_' || folders.vpu_dir || '_' || cycle_members.ensemble || '.nc' AS outflow_file,
    (row_number() OVER (PARTITION BY folders.vpu_dir ORDER BY cycle_members.ensemble DESC, cycle_members.path))::INTEGER AS rank
FROM folders CROSS JOIN cycle_members
"""
)

QINIT_COMPLETENESS_SQL = (
    "WITH "
    + VPU_FOLDERS_CTE
    + ", "
    + FOLDER_FILES_CTE
    + r""",
states AS (
    SELECT DISTINCT files.vpu_dir,
        try_strptime(regexp_extract(files.name, '^Qinit_(\d{10})\.nc$', 1), '%Y%m%d%H')::TIMESTAMP AS state_time
    FROM files JOIN folders USING (vpu_dir)
    WHERE regexp_full_match(files.name, 'Qinit_\d{10}\.nc')
),
dates AS (SELECT DISTINCT state_time FROM states)
SELECT dates.state_time, folders.vpu_dir
FROM dates CROSS JOIN folders
WHERE NOT EXISTS (SELECT 1 FROM states s WHERE s.vpu_dir = folders.vpu_dir AND s.state_time IS NOT DISTINCT FROM dates.state_time)
"""
)

QINIT_FALLBACK_SQL = (
    "WITH "
    + VPU_FOLDERS_CTE
    + ", "
    + FOLDER_FILES_CTE
    + ", "
    + FORCING_CYCLES_CTE
    + r""",
lags AS (SELECT * FROM (VALUES (24), (48), (72)) v(lag_hours)),
offers AS (
    SELECT folders.vpu_dir, cycles.cycle, lags.lag_hours,
        'rapid_input/' || folders.vpu_dir || '/Qinit_' || strftime(cycles.cycle - to_hours(lags.lag_hours), '%Y%m%d%H') || '.nc' AS want
    FROM folders CROSS JOIN cycles CROSS JOIN lags
),
found AS (
    SELECT offers.vpu_dir, offers.cycle, arg_min(offers.lag_hours, offers.lag_hours) AS lag_hours,
        arg_min(offers.want, offers.lag_hours) AS path
    FROM offers JOIN file_listing fl ON fl.path = offers.want AND NOT fl.is_dir
    GROUP BY offers.vpu_dir, offers.cycle
),
seasonal AS (
    SELECT vpu_dir, min(path) AS path FROM files WHERE regexp_full_match(name, 'seasonal_qinit.*\.nc') GROUP BY vpu_dir
)
SELECT folders.vpu_dir, cycles.cycle, found.lag_hours::INTEGER AS lag_hours,
    coalesce(found.path, seasonal.path) AS qinit_path,
    coalesce(found.path, seasonal.path) IS NOT NULL AS initialized
FROM folders CROSS JOIN cycles
LEFT JOIN found ON found.vpu_dir = folders.vpu_dir AND found.cycle = cycles.cycle
LEFT JOIN seasonal ON seasonal.vpu_dir = folders.vpu_dir
"""
)

NEXT_RETRIEVAL_DATE_SQL = (
    "WITH "
    + FORCING_CYCLES_CTE
    + r"""
SELECT coalesce(max(cycle)::DATE + 1, DATE '2026-05-01') AS next_date FROM cycles
"""
)

EXPIRED_CYCLES_SQL = r"""
SELECT path, strptime(substr(split_part(path, '/', 2), 1, 8), '%Y%m%d')::DATE AS cycle_date
FROM file_listing
WHERE is_dir AND regexp_full_match(path, '(forcing|outputs)/\d{8}\.\d{2}')
  AND try_strptime(substr(split_part(path, '/', 2), 1, 8), '%Y%m%d')::DATE < DATE '2026-06-06' - 4
"""

# Hindcast days around every cycle date: Mondays and Thursdays at 00:00 within two months.
_HINDCAST_AROUND_CTE = (
    FORCING_CYCLES_CTE
    + r""",
around AS (
    SELECT cycles.cycle AS "at", date_trunc('day', cycles.cycle) + to_days(o) AS s
    FROM cycles, (SELECT unnest(generate_series(-62, 62)) AS o)
    WHERE isodow(date_trunc('day', cycles.cycle) + to_days(o)) IN (1, 4)
)
"""
)

SNAP_DATES_SQL = (
    "WITH "
    + _HINDCAST_AROUND_CTE
    + r"""
SELECT "at", max(s) FILTER (WHERE s <= "at") AS "left", min(s) FILTER (WHERE s >= "at") AS "right"
FROM around GROUP BY "at"
"""
)

SHIFT_DATES_SQL = (
    "WITH "
    + _HINDCAST_AROUND_CTE
    + r""",
after AS (SELECT "at", s, row_number() OVER (PARTITION BY "at" ORDER BY s) AS k FROM around WHERE s > "at"),
before AS (SELECT "at", s, -row_number() OVER (PARTITION BY "at" ORDER BY s DESC) AS k FROM around WHERE s < "at"),
steps AS (SELECT * FROM after UNION ALL SELECT * FROM before),
shifts AS (SELECT * FROM (VALUES (-2), (-1), (0), (1), (3)) v(n))
SELECT cycles.cycle AS "at", shifts.n::INTEGER AS n,
    CASE WHEN shifts.n = 0 THEN cycles.cycle ELSE steps.s END AS shifted
FROM cycles CROSS JOIN shifts
LEFT JOIN steps ON steps."at" = cycles.cycle AND steps.k = shifts.n
"""
)

PRODUCT_DATE_SQL = (
    "WITH "
    + _HINDCAST_AROUND_CTE
    + r""",
snapped AS (SELECT "at", max(s) FILTER (WHERE s <= "at" + INTERVAL 1 DAY) AS base FROM around GROUP BY "at")
SELECT snapped."at", max(around.s) AS product
FROM snapped JOIN around ON around."at" = snapped."at" AND around.s < snapped.base
GROUP BY snapped."at"
"""
)

CYCLE_DATE_PARTS_SQL = (
    "WITH "
    + FORCING_CYCLES_CTE
    + r""",
days AS (SELECT DISTINCT cycle::DATE AS day FROM cycles)
SELECT day, day - 1 AS prev1, day - 2 AS prev2, day + 1 AS next1,
    isodow(day)::INTEGER AS weekday, strftime(day, '%A') AS weekday_name,
    year(day)::INTEGER AS year, month(day)::INTEGER AS month, dayofmonth(day)::INTEGER AS dom,
    strftime(day, '%d/%m/%Y') AS dmy
FROM days
"""
)

UNPARSED_CYCLE_DIRS_SQL = r"""
SELECT path FROM file_listing
WHERE is_dir AND regexp_full_match(path, '(forcing|outputs)/[^/]+')
  AND NOT regexp_matches(regexp_extract(path, '[^/]+$'), '\d{8}\.\d{2}')
"""

MISSING_REQUIRED_INPUTS_SQL = (
    "WITH picks AS ("
    + PICK_INPUTS_SQL
    + r""")
SELECT vpu_dir, list_sort(list(role)) AS missing_roles FROM picks WHERE NOT ok GROUP BY vpu_dir
"""
)

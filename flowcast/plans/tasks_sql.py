"""DuckDB statements of the jobs in ``tasks.py``."""

_TREE = r"""
WITH known AS (
    SELECT cycle, task, changed_at,
        CASE status WHEN 'aborted' THEN 1 WHEN 'active' THEN 2 WHEN 'queued' THEN 3 WHEN 'complete' THEN 4 END AS rank
    FROM task_log WHERE changed_at <= TIMESTAMP '2026-06-07 12:00:00'
),
newest AS (
    SELECT cycle, task, rank, changed_at FROM known WHERE rank IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cycle, task ORDER BY changed_at DESC, rank) = 1
),
above AS (
    SELECT cycle, rank, changed_at, array_to_string(string_split(task, '/')[1:k], '/') AS node
    FROM newest, LATERAL (SELECT unnest(range(1, len(string_split(task, '/')) + 1)) AS k)
),
tree AS (
    SELECT cycle, node, ['aborted', 'active', 'queued', 'complete'][min(rank)] AS status, count(*)::INTEGER AS n_tasks,
        (count(*) FILTER (WHERE rank = 4))::INTEGER AS n_complete, max(changed_at) AS last_change
    FROM above GROUP BY cycle, node
)
"""

TASK_TREE_STATUS_SQL = _TREE + "SELECT * FROM tree"

CYCLE_START_SQL = _TREE + r"""
SELECT c.cycle,
    EXISTS (FROM tree t WHERE t.cycle = c.cycle AND node = 'upstream_hres/fc' AND status = 'complete')
        OR EXISTS (FROM tree t WHERE t.cycle > c.cycle AND node = 'upstream_hres') AS may_start_hres,
    EXISTS (FROM tree t WHERE t.cycle = c.cycle AND node = 'upstream_ens/fc' AND status = 'complete')
        OR EXISTS (FROM tree t WHERE t.cycle > c.cycle AND node = 'upstream_ens') AS may_start_ens,
    (SELECT count(*) FROM tree t WHERE t.cycle = c.cycle AND node IN ('main/hres', 'main/ens') AND status = 'complete') = 2 AS may_start_products,
    EXISTS (FROM tree t WHERE t.cycle = c.cycle AND node = 'main/vpu_list' AND status = 'complete') AS finished
FROM (SELECT DISTINCT cycle FROM tree) c
"""

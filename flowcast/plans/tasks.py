"""Jobs over the log of scheduled tasks."""

from __future__ import annotations

import datetime as dt

from ..operators import task_log
from ..sources.tables import read_table

AT = dt.datetime(2026, 6, 7, 12)


def task_tree_status_job(spark, folder):
    """Status of every task and task family of each cycle at noon of 2026-06-07."""
    return task_log.task_tree_status(read_table(spark, folder, "task_log"), AT)


def cycle_start_job(spark, folder):
    """What each cycle may start at noon of 2026-06-07."""
    return task_log.cycle_start(read_table(spark, folder, "task_log"), AT)

"""Task states at a moment, their families, and what a cycle may start."""

import datetime as dt

from flowcast.operators import task_log

C1, C2 = dt.datetime(2026, 6, 1), dt.datetime(2026, 6, 2)
LOG = "task string, cycle timestamp_ntz, status string, changed_at timestamp_ntz"


def log(spark, *rows):
    return spark.createDataFrame([(task, cycle, status, cycle + dt.timedelta(hours=h)) for task, cycle, status, h in rows], LOG)


def tree(rows, hour):
    return {r.node: (r.status, r.n_tasks, r.n_complete) for r in task_log.task_tree_status(rows, C1 + dt.timedelta(hours=hour)).collect()}


def test_a_task_that_aborted_and_ran_again_is_complete(spark):
    rows = log(spark, ("main/ens/a", C1, "active", 1), ("main/ens/a", C1, "aborted", 2), ("main/ens/a", C1, "active", 3),
               ("main/ens/a", C1, "complete", 4), ("main/ens/b", C1, "complete", 1))
    assert tree(rows, 2)["main"] == ("aborted", 2, 1)
    assert tree(rows, 3.5)["main/ens"] == ("active", 2, 1)
    assert tree(rows, 4) == {"main": ("complete", 2, 2), "main/ens": ("complete", 2, 2), "main/ens/a": ("complete", 1, 1), "main/ens/b": ("complete", 1, 1)}
    assert tree(rows.union(rows).orderBy("status"), 4) == tree(rows, 4)


def test_changes_at_the_same_time_and_unknown_states(spark):
    rows = log(spark, ("t", C1, "complete", 1), ("t", C1, "queued", 1), ("t", C1, "suspended", 2))
    assert tree(rows, 5) == {"t": ("queued", 1, 0)}
    assert tree(rows, 0) == {}


def test_a_cycle_starts_when_its_weather_forecast_is_complete_or_past(spark):
    rows = log(spark, ("upstream_hres/fc/model", C1, "active", 5), ("upstream_hres/archive/save", C1, "complete", 5), ("upstream_ens/fc/1", C1, "complete", 6),
               ("main/hres/retrieve", C1, "complete", 9), ("main/ens/members/1", C1, "complete", 10), ("main/vpu_list/101/table", C1, "queued", 10),
               ("upstream_hres/fc/model", C2, "queued", 5))
    at = lambda hour: {r.cycle: tuple(r)[1:] for r in task_log.cycle_start(rows, C1 + dt.timedelta(hours=hour)).collect()}
    assert at(6) == {C1: (False, True, False, False)}
    # The model now works on the next cycle, so this one's forecast is as complete as it gets.
    assert at(30) == {C1: (True, True, True, False), C2: (False, False, False, False)}

"""Stored cubes, forecasts by reach, archived states and reruns of a whole cycle."""

import datetime as dt
import glob

import pyarrow.parquet as pq
import pytest

import oracle
from flowcast.operators import ensemble, quality

C1, C2 = dt.datetime(2026, 6, 1), dt.datetime(2026, 6, 2)
CLEAN = "cycle timestamp_ntz, vpu int, ensemble int, rivid long, time timestamp_ntz, qout double, landed_at timestamp_ntz"


def hours(cycle, *steps):
    return [cycle + dt.timedelta(hours=h) for h in steps]


def clean_rows(spark, *series):
    """One row for each ``(cycle, vpu, member, reach, times, flow)`` and time."""
    return spark.createDataFrame([(c, v, m, r, t, q, c) for c, v, m, r, times, q in series for t in times], CLEAN)


@pytest.fixture(scope="module")
def members(spark):
    """Two VPUs; member 52 is hourly, one reach lacks a member and one value is null."""
    return clean_rows(
        spark, (C1, 1, 1, 10, hours(C1, 3, 6), 1.5), (C1, 1, 2, 10, hours(C1, 3), None), (C1, 1, 52, 10, hours(C1, 1, 2, 3), 5.25),
        (C1, 1, 1, 11, hours(C1, 3), 2.5), (C1, 2, 1, 20, hours(C1, 3, 6), 7.0), (C2, 1, 1, 10, hours(C2, 3), 9.0),
    )


def test_a_cube_holds_every_reach_member_and_time(members):
    found = {tuple(r)[:5]: r.qout for r in ensemble.forecast_cube(members).collect()}
    delivered = {tuple(r)[:5]: r.qout for r in members.select("cycle", "vpu", "rivid", "ensemble", "time", "qout").collect()}
    axes = {(C1, 1): ((10, 11), (1, 2, 52), hours(C1, 1, 2, 3, 6)), (C1, 2): ((20,), (1,), hours(C1, 3, 6)), (C2, 1): ((10,), (1,), hours(C2, 3))}
    cells = [(c, v, r, m, t) for (c, v), (reaches, numbers, times) in axes.items() for r in reaches for m in numbers for t in times]
    assert found == {cell: delivered.get(cell) for cell in cells}


def test_missing_steps_of_absent_members_and_odd_times(spark):
    full = [3 * k for k in range(1, 121)]
    rows = clean_rows(
        spark, (C1, 1, 1, 10, hours(C1, *full[:-2]), 1.0), (C1, 1, 1, 11, hours(C1, *full), None), (C1, 1, 52, 11, hours(C1, *range(1, 241)), 1.0),
        (C1, 1, 1, 10, [C1 + dt.timedelta(hours=357, minutes=30), C1], 1.0),
    )
    found = {}
    for r in quality.missing_flow_steps(rows).collect():
        found.setdefault((r.ensemble, r.rivid), set()).add(r.time)
    # Reach 10 lacks two steps of member 1 and all of member 52, which is there for reach 11.
    assert found == {(1, 10): set(hours(C1, 357, 360)), (52, 10): set(hours(C1, *range(1, 241)))}

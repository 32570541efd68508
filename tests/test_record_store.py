"""The stored record: any order of cycles, reruns that lose values, imported values, compaction."""

import datetime as dt
import os

import pytest

from flowcast import record_store
from flowcast.operators import record
from flowcast.session import work_folder

DAYS = [dt.datetime(2026, 6, d) for d in (1, 2, 3)]
HOURS = lambda h: DAYS[0] + dt.timedelta(hours=h)


def means(spark, cycle, flow, vpu=101, without=()):
    """Two days of made-up 3-hourly means of one reach; steps in ``without`` are null."""
    rows = [(cycle, vpu, 1, cycle + dt.timedelta(hours=3 * k), None if k in without else flow + k) for k in range(1, 17)]
    return spark.createDataFrame(rows, "cycle timestamp_ntz, vpu int, rivid long, time timestamp_ntz, qout double")


def apply(run, path):
    record_store.apply_cycles(record.record_contributions(run), path, run)


def values(spark, path):
    rows = record_store.read_record(spark, path).collect()
    assert len({(r.vpu, r.year, r.rivid, r.time) for r in rows}) == len(rows)
    return {(r.vpu, r.time): r.qout for r in rows if r.qout is not None}


def files(path):
    return {os.path.join(d, f) for d, _, names in os.walk(path.removeprefix("file:")) for f in names if f.endswith(".parquet")}


def test_record_is_the_same_for_single_runs_in_any_order(spark):
    first, second = means(spark, DAYS[0], 10.0), means(spark, DAYS[1], 50.0)
    root = work_folder(spark, "record-test")
    for name, runs in {"a": [first, second], "b": [second, first, first], "c": [first.union(second)]}.items():
        for run in runs:
            apply(run, f"{root}/{name}")
    a, b, c = (values(spark, f"{root}/{name}") for name in "abc")
    assert a == b == c and len(a) == 16
    assert a[101, HOURS(3)] == 11.0 and a[101, HOURS(27)] == 51.0
    assert record_store.read_record(spark, f"{root}/a").count() == 2920


def test_a_rerun_withdraws_what_it_no_longer_has(spark):
    path = work_folder(spark, "record-test")
    apply(means(spark, DAYS[0], 10.0).union(means(spark, DAYS[0], 20.0, vpu=102)), path)
    rerun = means(spark, DAYS[0], 30.0, without=(2, 3))
    apply(rerun, path)
    # The rerun lacks VPU 102 and two steps, as a record made from the rerun alone does.
    alone = {(r.vpu, r.time): r.qout for r in record.record_upsert(rerun).collect() if r.qout is not None}
    assert values(spark, path) == alone and len(alone) == 6


def test_imported_values_show_where_no_cycle_has_one(spark):
    path = work_folder(spark, "record-test")
    schema = "vpu int, year int, rivid long, time timestamp_ntz, qout double"
    record_store.import_record(spark.createDataFrame([(101, 2026, 1, HOURS(h), 1.0) for h in (0, 3, 6)], schema), path)
    apply(means(spark, DAYS[0], 10.0), path)
    assert [values(spark, path).get((101, HOURS(h))) for h in (0, 3, 6)] == [1.0, 11.0, 12.0]
    for _ in range(2):
        apply(means(spark, DAYS[0], 10.0, without=(1,)), path)
        assert [values(spark, path).get((101, HOURS(h))) for h in (0, 3, 6)] == [1.0, 1.0, 12.0]


def test_applying_a_cycle_writes_only_its_own_folders(spark):
    path = work_folder(spark, "record-test")
    apply(means(spark, DAYS[0], 10.0), path)
    before = files(path)
    apply(means(spark, DAYS[1], 10.0), path)
    assert before < files(path)
    assert all("2026-06-02" in name for name in files(path) - before)


def test_compaction_keeps_the_record_and_later_reruns(spark):
    path = work_folder(spark, "record-test")
    for k, day in enumerate(DAYS):
        apply(means(spark, day, 100.0 * k), path)
    before = values(spark, path)
    record_store.compact(spark, path, DAYS[2])
    assert values(spark, path) == before
    apply(means(spark, DAYS[2], 900.0), path)
    assert values(spark, path)[101, DAYS[2] + dt.timedelta(hours=3)] == 901.0
    assert values(spark, path)[101, HOURS(3)] == 1.0


def test_a_record_that_was_never_stored(spark):
    with pytest.raises(FileNotFoundError):
        record_store.read_record(spark, work_folder(spark, "record-test"))

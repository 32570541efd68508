"""Jobs over the file listing of a forecast deployment."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import calendar, catalog
from ..sources import listing as L
from ..sources.tables import read_table

WORK_CYCLE = dt.datetime(2026, 6, 6, 0)
DEFAULT_RETRIEVAL = dt.date(2026, 5, 1)
TODAY = dt.date(2026, 6, 6)
SHIFTS = [-2, -1, 0, 1, 3]


def _listing(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "file_listing")


def valid_vpus_job(spark, folder):
    """Input folders that count as VPUs."""
    return L.valid_vpus(_listing(spark, folder))


def parse_member_number_job(spark, folder):
    """Member number of every runoff file."""
    return L.parse_member_number(_listing(spark, folder))


def parse_cycle_job(spark, folder):
    """Cycle of every forecast directory."""
    return L.parse_cycle(_listing(spark, folder))


def pick_inputs_job(spark, folder):
    """Input file of every role in every VPU folder."""
    return L.pick_inputs(_listing(spark, folder))


def unparsed_cycle_dirs_job(spark, folder):
    """Forecast directories whose name holds no cycle tag (reported, not parsed)."""
    return L.unparsed_cycle_dirs(_listing(spark, folder))


def missing_required_inputs_job(spark, folder):
    """VPU folders that fail because a required input role has no file."""
    return L.missing_required_inputs(L.pick_inputs(_listing(spark, folder)))


def work_list_json_job(spark, folder):
    """The work list of the 2026-06-06 00 cycle as one JSON object keyed by job id."""
    return catalog.work_list_json(catalog.work_list(_listing(spark, folder), WORK_CYCLE))


def member_catalog_job(spark, folder):
    """VPUs of each cycle with a high-resolution output and their combined file."""
    return L.member_catalog(_listing(spark, folder))


def work_list_job(spark, folder):
    """Work list of the 2026-06-06 00 cycle."""
    return catalog.work_list(_listing(spark, folder), WORK_CYCLE)


def qinit_completeness_job(spark, folder):
    """Folders lacking the state file of a state date."""
    return catalog.qinit_completeness(_listing(spark, folder))


def qinit_fallback_job(spark, folder):
    """Initial-state file of every VPU folder and cycle."""
    return catalog.qinit_fallback(_listing(spark, folder))


def next_retrieval_date_job(spark, folder):
    """Next forcing date to retrieve."""
    return catalog.next_retrieval_date(_listing(spark, folder), DEFAULT_RETRIEVAL)


def expired_cycles_job(spark, folder):
    """Cycle directories past the four-day retention on 2026-06-06."""
    return catalog.expired_cycles(_listing(spark, folder), TODAY)


def cycle_readiness_job(spark, folder):
    """Whether each forcing cycle may start its products."""
    return catalog.cycle_readiness(_listing(spark, folder))


def _cycle_dates(spark, folder):
    return L.forcing_cycles(_listing(spark, folder)).select(F.col("cycle").alias("at"))


def snap_dates_job(spark, folder):
    """Cycle dates snapped onto the hindcast days."""
    return calendar.snap_dates(spark, _cycle_dates(spark, folder), calendar.HINDCAST)


def shift_dates_job(spark, folder):
    """Cycle dates moved along the hindcast days."""
    return calendar.shift_dates(spark, _cycle_dates(spark, folder), calendar.HINDCAST, SHIFTS)


def product_date_job(spark, folder):
    """Product date of every cycle."""
    return calendar.product_date(spark, _cycle_dates(spark, folder), calendar.HINDCAST, 1, -1)


def cycle_date_parts_job(spark, folder):
    """Calendar parts of every cycle date."""
    days = L.forcing_cycles(_listing(spark, folder)).select(F.to_date("cycle").alias("day")).distinct()
    return calendar.cycle_date_parts(days)

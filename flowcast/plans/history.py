"""Jobs over the historical simulation: states, series access, exports and calendars."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import calendar, climate, exports, series, skill, state, thresholds
from ..operators.ordering import partition_ranges
from ..sources.tables import read_table
from ..functions.times import wall_clock

SEASON_DATE = dt.date(2026, 6, 1)
STATE_TIME = dt.datetime(2025, 12, 31)
WINDOW_ZONE = "America/Chicago"
WINDOW_START = dt.datetime(2025, 3, 1)
WINDOW_END = dt.datetime(2025, 11, 30)
IHG_START = dt.date(2025, 12, 1)
IHG_END = dt.date(2025, 12, 31)


def _hist(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "hist_flow")


def _gauge_ids(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "gauges").select(F.col("comid").alias("rivid"))


def seasonal_initial_state_job(spark: SparkSession, folder: str) -> DataFrame:
    """Seasonal mean flow around 1 June per reach, in network order."""
    return state.seasonal_state(_hist(spark, folder), read_table(spark, folder, "connectivity"), SEASON_DATE)


def state_at_job(spark: SparkSession, folder: str) -> DataFrame:
    """Network-ordered state at the last time of every reach."""
    return state.state_at(_hist(spark, folder), read_table(spark, folder, "connectivity"), index=-1)


def state_at_time_job(spark: SparkSession, folder: str) -> DataFrame:
    """Network-ordered state at 2025-12-31 00:00."""
    return state.state_at(_hist(spark, folder), read_table(spark, folder, "connectivity"), at=STATE_TIME)


def select_reaches_window_job(spark: SparkSession, folder: str) -> DataFrame:
    """Gauged reaches between 1 March and 30 November 2025, local Chicago time."""
    return series.select_reaches_window(
        _hist(spark, folder), _gauge_ids(spark, folder), WINDOW_ZONE, WINDOW_START, WINDOW_END
    )


def missing_reach_ids_job(spark: SparkSession, folder: str) -> DataFrame:
    """Gauged reaches with no historical series."""
    return series.missing_reach_ids(_hist(spark, folder), _gauge_ids(spark, folder))


def time_index_slice_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows at positions 100..399 of the sorted distinct time axis."""
    return series.time_index_slice(_hist(spark, folder), 100, 400)


def resample_flow_job(spark: SparkSession, folder: str) -> DataFrame:
    """Five-day maxima of every reach, empty bins kept."""
    return series.resample(_hist(spark, folder), "5D", "max")


def return_period_fit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Flood thresholds of every reach from the yearly maxima of its simulated history."""
    return thresholds.fit_return_periods(_hist(spark, folder))


def flood_events_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every past flood of every reach."""
    return climate.flood_events(_hist(spark, folder), read_table(spark, folder, "return_periods"))


def monthly_flow_rank_job(spark: SparkSession, folder: str) -> DataFrame:
    """How wet or dry every month was against the same month of other years."""
    return climate.monthly_flow_rank(_hist(spark, folder))


def bias_corrected_simulation_job(spark: SparkSession, folder: str) -> DataFrame:
    """The simulated history of gauged reaches, distributed like the observed flows."""
    return climate.bias_corrected_simulation(_hist(spark, folder), read_table(spark, folder, "gauge_values"), read_table(spark, folder, "gauges"))


def simulation_skill_job(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the historical simulation against the observations of every gauged reach."""
    return skill.simulation_skill(_hist(spark, folder), read_table(spark, folder, "gauge_values"), read_table(spark, folder, "gauges"))


def export_series_csv_job(spark: SparkSession, folder: str) -> DataFrame:
    """Headerless time,flow CSV lines of every reach."""
    return exports.export_series_csv(_hist(spark, folder))


def series_names(flow: DataFrame) -> DataFrame:
    """One XYS series per reach of ``flow``, identified by the reach id."""
    ids = flow.select("rivid").distinct()
    return ids.select(
        "rivid", F.col("rivid").alias("series_id"), exports.series_name(F.col("rivid")).alias("series_name")
    )


def export_xys_job(spark: SparkSession, folder: str) -> DataFrame:
    """XYS text of every reach of the history."""
    hist = _hist(spark, folder)
    return exports.export_xys(hist, series_names(hist))


def ihg_connections(hist: DataFrame, connect: DataFrame) -> DataFrame:
    """Connection list of each VPU: its network reaches that have history, link id = ``pos``."""
    conn = connect.select("vpu", "pos", "rivid").join(hist.select("rivid").distinct(), "rivid", "left_semi")
    return conn.select(
        "vpu", F.col("pos").alias("link_id"), F.lit(0).alias("node_id"), F.lit(0.0).alias("baseflow"), "rivid"
    )


def ihg_times(hist: DataFrame, start: dt.date = IHG_START, end: dt.date = IHG_END) -> DataFrame:
    """Distinct history times on the days ``start`` .. ``end``."""
    lo = wall_clock(dt.datetime.combine(start, dt.time()))
    hi = wall_clock(end + dt.timedelta(days=1))
    return hist.filter((F.col("time") >= lo) & (F.col("time") < hi)).select("time").distinct()


def export_ihg_job(spark: SparkSession, folder: str) -> DataFrame:
    """Hydrograph input lines of every VPU for December 2025."""
    hist = _hist(spark, folder)
    conns = ihg_connections(hist, read_table(spark, folder, "connectivity"))
    return exports.export_ihg(hist, conns, ihg_times(hist))


def ihg_skipped_job(spark: SparkSession, folder: str) -> DataFrame:
    """VPUs left out of the hydrograph input because a listed reach lacks a December value."""
    hist = _hist(spark, folder)
    conns = ihg_connections(hist, read_table(spark, folder, "connectivity"))
    return exports.ihg_missing(conns, hist, ihg_times(hist))


def _span(spark: SparkSession, folder: str):
    h = _hist(spark, folder)
    return h.agg(F.min("time")).scalar(), h.agg(F.max("time")).scalar()


def year_grid_job(spark: SparkSession, folder: str) -> DataFrame:
    """3-hourly record grid of every year of the history."""
    years = _hist(spark, folder).select(F.year("time").alias("year")).distinct()
    return calendar.year_grid(years)


def calendar_sequence_job(spark: SparkSession, folder: str) -> DataFrame:
    """1st, last day, Mondays and Thursdays at 00:00 and 12:00 over the history span."""
    first, last = _span(spark, folder)
    p = calendar.Pattern(monthdays=(1, -1), weekdays=(1, 4), times=(dt.time(0), dt.time(12)))
    return calendar.calendar_sequence(spark, first + F.make_dt_interval(F.lit(0), F.lit(6)), last, p)


def calendar_range_job(spark: SparkSession, folder: str) -> DataFrame:
    """Month ends over the history span, stop included."""
    first, last = _span(spark, folder)
    return calendar.calendar_sequence(spark, first, last, calendar.Pattern(monthdays=(-1,)), include_stop=True)


def date_range_job(spark: SparkSession, folder: str) -> DataFrame:
    """Six-hourly date-times from the first to the last history time."""
    first, last = _span(spark, folder)
    return calendar.date_range(spark, first, last, 6 * 3600)


def date_range_backward_job(spark: SparkSession, folder: str) -> DataFrame:
    """Daily date-times from the last history time back to the first."""
    first, last = _span(spark, folder)
    return calendar.date_range(spark, last, first, -86400)


def named_sequences_job(spark: SparkSession, folder: str) -> DataFrame:
    """Hindcast and seasonal run dates over the history span."""
    first, last = _span(spark, folder)
    return calendar.named_sequence(spark, "hindcast", first, last).unionByName(
        calendar.named_sequence(spark, "seasonal", first, last)
    )


def partition_ranges_job(spark: SparkSession, folder: str, groups: int = 7) -> DataFrame:
    """Split the network-ordered reaches into ``groups`` contiguous, nearly equal groups."""
    items = read_table(spark, folder, "connectivity").select("vpu", "pos", "rivid")
    return partition_ranges(items, ["vpu", "pos"], groups).select("rivid", "item_index", "grp")

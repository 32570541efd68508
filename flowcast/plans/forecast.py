"""Jobs over the member flow of forecast cycles: clean rows, ensemble products, checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import record_store, sinks
from ..functions.times import wall_clock
from ..operators import ensemble, exports, outlook, products, quality, record, series, skill, state
from ..session import cut_lineage, work_folder
from ..sources.members import clean_member_rows, counted_files, gathered_by_reach, latest_delivery, parsed_member_rows, quarantined_rows, scan_member_files
from ..sources.tables import read_table


def clean_members(spark: SparkSession, folder: str, *how) -> DataFrame:
    """Clean rows of the member table; ``how`` are further arguments of ``clean_member_rows``."""
    return clean_member_rows(read_table(spark, folder, "member_flow"), *how)


def ensemble_means(spark: SparkSession, folder: str) -> DataFrame:
    return ensemble.ensemble_mean(clean_members(spark, folder))


def stored_means(spark: SparkSession, folder: str) -> DataFrame:
    """The ensemble mean materialised once in the checkpoint folder.

    Products read the mean more than once (the per-folder first time, the
    per-reach maximum, the rows themselves); reading a stored mean, a
    fifty-second of the member rows, keeps those branches from each scanning
    and shuffling the member table again.
    """
    return cut_lineage(ensemble_means(spark, folder))


def ingest_member_flow_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clean member rows: cycle, VPU and member from the file name; latest delivery per key."""
    return clean_members(spark, folder)


def quarantine_job(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered member rows whose file name does not parse."""
    return quarantined_rows(read_table(spark, folder, "member_flow"))


def ensemble_mean_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mean flow of members 1..51 per cycle, VPU, reach and time."""
    return ensemble_means(spark, folder)


def map_style_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """Map classification table of the first ten days of every cycle and VPU."""
    return products.map_style(stored_means(spark, folder), read_table(spark, folder, "return_periods"))


def map_csv_by_time_job(spark: SparkSession, folder: str) -> DataFrame:
    """Map table rows of all VPUs of a cycle keyed by their per-timestamp CSV file."""
    return products.map_rows_by_time(map_style_table_job(spark, folder))


def forecast_warnings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Flood warnings of large streams whose forecast mean reaches the 2-year threshold."""
    return products.forecast_warnings(
        stored_means(spark, folder),
        read_table(spark, folder, "return_periods"),
        read_table(spark, folder, "reaches"),
    )


def forecast_record_upsert_job(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly 3-hourly record of first-day means; the latest cycle wins per reach and time."""
    return record.record_upsert(stored_means(spark, folder))


def short_state_series_job(spark: SparkSession, folder: str) -> DataFrame:
    """(cycle, vpu) groups that get no initial state because a reach has fewer than eight mean steps."""
    return state.short_series(stored_means(spark, folder))


def init_flows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Initial state of the next cycle: the mean at the eighth time step of every reach."""
    return state.init_flows(stored_means(spark, folder))


def reach_max_flow_job(spark: SparkSession, folder: str) -> DataFrame:
    """Largest ensemble-mean flow of every reach and cycle, and when it occurs."""
    return products.reach_max_flow(ensemble_means(spark, folder))


def ensemble_stack_job(spark: SparkSession, folder: str) -> DataFrame:
    """Members 1..51 of every cycle, VPU, reach and time as one ordered array."""
    return ensemble.ensemble_stack(clean_members(spark, folder))


def forecast_cube_job(spark: SparkSession, folder: str) -> DataFrame:
    """All 52 members of every cycle and VPU on the union of their time axes."""
    members = read_table(spark, folder, "member_flow")
    parsed = parsed_member_rows(members)
    # The axes come from narrow columns of the scan; only the clean rows are shuffled.
    return ensemble.forecast_cube(latest_delivery(gathered_by_reach(parsed, members)), ensemble.folder_axes(parsed))


REQUESTED_REACHES = 10


def requested_reaches(gauges: DataFrame, n: int = REQUESTED_REACHES) -> list[int]:
    """The ``n`` largest gauged reach ids."""
    return [r.comid for r in gauges.select("comid").distinct().orderBy(F.desc("comid")).limit(n).collect()]


def reach_forecasts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Complete forecasts of ten gauged reaches, read from a store of all forecasts."""
    store = work_folder(spark, "forecasts-by-reach")
    sinks.write_by_reach(clean_members(spark, folder).drop("landed_at"), store)
    return sinks.read_reaches(spark, store, requested_reaches(read_table(spark, folder, "gauges")))


def reaches_without_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    """Those of the ten gauged reaches that have no forecasts."""
    asked = read_table(spark, folder, "gauges").where(F.col("comid").isin(requested_reaches(read_table(spark, folder, "gauges"))))
    return series.missing_reach_ids(read_table(spark, folder, "member_flow"), asked.select(F.col("comid").alias("rivid")))


def archive_initial_states_job(spark: SparkSession, folder: str) -> DataFrame:
    """The initial states of every cycle that has them all, archived by cycle; which states are archived, held back or missing."""
    states = cut_lineage(state.init_flows(stored_means(spark, folder)))
    return sinks.archive_states(states, state.expected_states(states), work_folder(spark, "state-archive"))


def _forecast_reaches(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (vpu, rivid) of the member rows, reduced before any shuffle and stored once for several joins."""
    return cut_lineage(quality.forecast_reaches(parsed_member_rows(read_table(spark, folder, "member_flow"))))


def sim_length_job(spark: SparkSession, folder: str) -> DataFrame:
    """Simulated span of every member output."""
    return quality.sim_length(parsed_member_rows(read_table(spark, folder, "member_flow")))


def time_axis_valid_job(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every delivered member file has a usable time axis."""
    return quality.time_axis_valid(read_table(spark, folder, "member_flow"))


def missing_flow_steps_job(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast steps each member should have delivered for each reach but did not."""
    return quality.missing_flow_steps(parsed_member_rows(read_table(spark, folder, "member_flow")))


def add_lat_lon_z_job(spark: SparkSession, folder: str) -> DataFrame:
    """Location and elevation of every forecast reach; fails when one lacks a location."""
    return quality.add_lat_lon_z(_forecast_reaches(spark, folder), read_table(spark, folder, "reaches"))


def unmatched_flow_reaches_job(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast reaches missing from the network and network reaches without flow."""
    return quality.unmatched_flow_reaches(_forecast_reaches(spark, folder), read_table(spark, folder, "connectivity"))


def forecast_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Spread of the ensemble per reach and time, beside the high-resolution forecast."""
    return outlook.forecast_stats(clean_members(spark, folder))


def flood_probability_job(spark: SparkSession, folder: str) -> DataFrame:
    """Daily share of ensemble members that reach each flood threshold."""
    return outlook.flood_probability(clean_members(spark, folder), read_table(spark, folder, "return_periods"))


def warning_changes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Flood warnings that are new, withdrawn, raised, lowered or the same since the cycle before."""
    means = stored_means(spark, folder)
    tables = (read_table(spark, folder, name) for name in ("return_periods", "reaches"))
    return outlook.warning_changes(cut_lineage(products.forecast_warnings(means, *tables)), means)


def forecast_verification_job(spark: SparkSession, folder: str) -> DataFrame:
    """Errors of past forecasts against the later record, by VPU and days ahead.

    The record needs the means of first days only, so these are all that is
    shuffled for it. The other rows are gathered by the keys on which they
    meet the record, which spares a shuffle of all forecasts for that join.
    """
    files = counted_files(read_table(spark, folder, "member_flow"), F.min("time").alias("time"))
    clean = clean_members(spark, folder, files, ("vpu", "rivid", "time"))
    first_days = record.first_day_members(clean, files)
    return skill.forecast_verification(clean, cut_lineage(ensemble.ensemble_mean(first_days)))


def warning_hydrographs_job(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Forecast hydrographs of all reaches under flood warning, written as one text file per cycle and reach.

    The files go to a new folder of ``out_root``, by default of the checkpoint folder; the lines are returned.
    """
    means = stored_means(spark, folder)
    warnings = products.forecast_warnings(means, read_table(spark, folder, "return_periods"), read_table(spark, folder, "reaches"))
    lines = cut_lineage(exports.warning_hydrographs(means, warnings))
    sinks.write_hydrographs(lines, out_root or work_folder(spark, "hydrographs"))
    return lines


def members_from_files(spark: SparkSession, root: str, extension: str = ".parquet") -> DataFrame:
    """Clean member rows of a tree of delivered member files.

    The tree has thousands of files, so names and row counts come from one pass over them.
    """
    delivered = scan_member_files(spark, root, extension)
    return clean_member_rows(delivered, counted_files(delivered)).drop("landed_at")


def daily_forecast_cycle(
    spark: SparkSession, folder: str, out_root: str | None = None, cycle: dt.datetime | None = None
) -> DataFrame:
    """Run the forecast cycle(s) end to end: clean members, mean, map table, warnings, record, states.

    ``cycle`` limits the run to one cycle (default: every cycle in the
    member table). The ensemble mean is materialised once in the checkpoint
    folder and every product reads it. With ``out_root`` all products are
    written under it (members, means, map tables and CSVs, warnings, record,
    initial states, cube); the returned table counts the rows of each product
    per (cycle, vpu).
    """
    members = read_table(spark, folder, "member_flow")
    if cycle is not None:
        # The cycle folder is part of every file name: this test reaches the
        # scan, so other cycles' rows are dropped before the join and shuffle.
        members = members.filter(F.col("source_file").contains(cycle.strftime("%Y%m%d.%H/")))
    parsed = parsed_member_rows(members)
    if cycle is not None:
        parsed = parsed.filter(F.col("cycle") == wall_clock(cycle))
    clean = latest_delivery(gathered_by_reach(parsed, members))
    if out_root is not None:
        clean = cut_lineage(clean)  # three products read it
    nces = cut_lineage(ensemble.ensemble_mean(clean))
    rp = read_table(spark, folder, "return_periods")
    map_table = products.map_style(nces, rp)
    warnings = products.forecast_warnings(nces, rp, read_table(spark, folder, "reaches"))
    states = state.init_flows(nces)
    if out_root is not None:
        root = out_root.rstrip("/")
        sinks.write_members(clean, f"{root}/members")
        sinks.write_means(nces, f"{root}/means")
        sinks.write_map_table(map_table, f"{root}/map_style_tables", nces, skip_existing=False)
        sinks.write_map_csv_by_time(products.map_rows_by_time(map_table), f"{root}/map_style_csv")
        sinks.write_warnings(warnings, f"{root}/warnings", nces)
        record_store.apply_cycles(record.record_contributions(nces), f"{root}/record", nces)
        sinks.write_states(states, f"{root}/qinit", nces)
        axes = cut_lineage(ensemble.folder_axes(clean))
        sinks.write_cube(ensemble.cube_arrays(clean, axes), f"{root}/cube", axes)
    keys = ["cycle", "vpu"]
    counts = [
        nces.groupBy(*keys).agg(F.countDistinct("rivid").alias("n_reaches"), F.count("*").alias("n_mean_rows")),
        map_table.groupBy(*keys).agg(F.count("*").alias("n_map_rows")),
        warnings.groupBy(*keys).agg(F.count("*").alias("n_warnings")),
        states.groupBy(*keys).agg(F.count("*").alias("n_states")),
        state.short_series(nces).select(*keys, F.col("short_reaches").alias("n_short_reaches")),
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.join(c, keys, "left")
    return out.fillna(0, ["n_map_rows", "n_warnings", "n_states", "n_short_reaches"])


def daily_forecast_cycle_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every cycle of the member table through all products; rows counted per (cycle, vpu)."""
    return daily_forecast_cycle(spark, folder)

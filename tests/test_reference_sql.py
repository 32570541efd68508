"""Every job with a reference SQL statement returns the same rows as DuckDB running that statement."""

import pytest

import oracle
from flowcast.plans import (
    forecast,
    forecast_sql,
    history,
    history_sql,
    listing,
    listing_sql,
    network,
    network_sql,
    tasks,
    tasks_sql,
)

CASES = [
    ("ingest_member_flow", forecast.ingest_member_flow_job, forecast_sql.INGEST_MEMBER_FLOW_SQL),
    ("ensemble_mean", forecast.ensemble_mean_job, forecast_sql.ENSEMBLE_MEAN_SQL),
    ("map_style_table", forecast.map_style_table_job, forecast_sql.MAP_STYLE_TABLE_SQL),
    ("map_csv_by_time", forecast.map_csv_by_time_job, forecast_sql.MAP_CSV_BY_TIME_SQL),
    ("forecast_warnings", forecast.forecast_warnings_job, forecast_sql.FORECAST_WARNINGS_SQL),
    ("forecast_record_upsert", forecast.forecast_record_upsert_job, forecast_sql.FORECAST_RECORD_UPSERT_SQL),
    ("init_flows", forecast.init_flows_job, forecast_sql.INIT_FLOWS_SQL),
    ("reach_max_flow", forecast.reach_max_flow_job, forecast_sql.REACH_MAX_FLOW_SQL),
    ("ensemble_stack", forecast.ensemble_stack_job, forecast_sql.ENSEMBLE_STACK_SQL),
    ("forecast_cube", forecast.forecast_cube_job, forecast_sql.FORECAST_CUBE_SQL),
    ("sim_length", forecast.sim_length_job, forecast_sql.SIM_LENGTH_SQL),
    ("time_axis_valid", forecast.time_axis_valid_job, forecast_sql.TIME_AXIS_VALID_SQL),
    ("missing_flow_steps", forecast.missing_flow_steps_job, forecast_sql.MISSING_FLOW_STEPS_SQL),
    ("add_lat_lon_z", forecast.add_lat_lon_z_job, forecast_sql.ADD_LAT_LON_Z_SQL),
    ("unmatched_flow_reaches", forecast.unmatched_flow_reaches_job, forecast_sql.UNMATCHED_FLOW_REACHES_SQL),
    ("seasonal_initial_state", history.seasonal_initial_state_job, history_sql.SEASONAL_INITIAL_STATE_SQL),
    ("state_at", history.state_at_job, history_sql.STATE_AT_SQL),
    ("state_at_time", history.state_at_time_job, history_sql.STATE_AT_TIME_SQL),
    ("select_reaches_window", history.select_reaches_window_job, history_sql.SELECT_REACHES_WINDOW_SQL),
    ("missing_reach_ids", history.missing_reach_ids_job, history_sql.MISSING_REACH_IDS_SQL),
    ("time_index_slice", history.time_index_slice_job, history_sql.TIME_INDEX_SLICE_SQL),
    ("resample_flow", history.resample_flow_job, history_sql.RESAMPLE_FLOW_SQL),
    ("export_series_csv", history.export_series_csv_job, history_sql.EXPORT_SERIES_CSV_SQL),
    ("export_xys", history.export_xys_job, history_sql.EXPORT_XYS_SQL),
    ("export_ihg", history.export_ihg_job, history_sql.EXPORT_IHG_SQL),
    ("year_grid", history.year_grid_job, history_sql.YEAR_GRID_SQL),
    ("calendar_sequence", history.calendar_sequence_job, history_sql.CALENDAR_SEQUENCE_SQL),
    ("calendar_range", history.calendar_range_job, history_sql.CALENDAR_RANGE_SQL),
    ("date_range", history.date_range_job, history_sql.DATE_RANGE_SQL),
    ("date_range_backward", history.date_range_backward_job, history_sql.DATE_RANGE_BACKWARD_SQL),
    ("named_sequences", history.named_sequences_job, history_sql.NAMED_SEQUENCES_SQL),
    ("partition_ranges", history.partition_ranges_job, history_sql.PARTITION_RANGES_SQL),
    ("valid_vpus", listing.valid_vpus_job, listing_sql.VALID_VPUS_SQL),
    ("parse_member_number", listing.parse_member_number_job, listing_sql.PARSE_MEMBER_NUMBER_SQL),
    ("parse_cycle", listing.parse_cycle_job, listing_sql.PARSE_CYCLE_SQL),
    ("pick_inputs", listing.pick_inputs_job, listing_sql.PICK_INPUTS_SQL),
    ("member_catalog", listing.member_catalog_job, listing_sql.MEMBER_CATALOG_SQL),
    ("work_list", listing.work_list_job, listing_sql.WORK_LIST_SQL),
    ("qinit_completeness", listing.qinit_completeness_job, listing_sql.QINIT_COMPLETENESS_SQL),
    ("qinit_fallback", listing.qinit_fallback_job, listing_sql.QINIT_FALLBACK_SQL),
    ("next_retrieval_date", listing.next_retrieval_date_job, listing_sql.NEXT_RETRIEVAL_DATE_SQL),
    ("expired_cycles", listing.expired_cycles_job, listing_sql.EXPIRED_CYCLES_SQL),
    ("snap_dates", listing.snap_dates_job, listing_sql.SNAP_DATES_SQL),
    ("shift_dates", listing.shift_dates_job, listing_sql.SHIFT_DATES_SQL),
    ("product_date", listing.product_date_job, listing_sql.PRODUCT_DATE_SQL),
    ("cycle_date_parts", listing.cycle_date_parts_job, listing_sql.CYCLE_DATE_PARTS_SQL),
    ("network_profile", network.network_profile_job, network_sql.NETWORK_PROFILE_SQL),
    ("reach_extent", network.reach_extent_job, network_sql.REACH_EXTENT_SQL),
    ("deaccumulate_runoff", network.deaccumulate_runoff_job, network_sql.DEACCUMULATE_RUNOFF_SQL),
    ("inflow_from_runoff", network.inflow_from_runoff_job, network_sql.INFLOW_FROM_RUNOFF_SQL),
    ("missing_member_steps", network.missing_member_steps_job, network_sql.MISSING_MEMBER_STEPS_SQL),
    ("gauge_to_reach", network.gauge_to_reach_job, network_sql.GAUGE_TO_REACH_SQL),
    ("gauge_daily_matrix", network.gauge_daily_matrix_job, network_sql.GAUGE_DAILY_MATRIX_SQL),
    ("member_quarantine", forecast.quarantine_job, forecast_sql.MEMBER_QUARANTINE_SQL),
    ("short_state_series", forecast.short_state_series_job, forecast_sql.SHORT_STATE_SERIES_SQL),
    ("unparsed_cycle_dirs", listing.unparsed_cycle_dirs_job, listing_sql.UNPARSED_CYCLE_DIRS_SQL),
    ("missing_required_inputs", listing.missing_required_inputs_job, listing_sql.MISSING_REQUIRED_INPUTS_SQL),
    ("flood_events", history.flood_events_job, history_sql.FLOOD_EVENTS_SQL),
    ("monthly_flow_rank", history.monthly_flow_rank_job, history_sql.MONTHLY_FLOW_RANK_SQL),
    ("forcing_id_profile", network.forcing_id_profile_job, network_sql.FORCING_ID_PROFILE_SQL),
    ("reach_forecasts", forecast.reach_forecasts_job, forecast_sql.REACH_FORECASTS_SQL),
    ("reaches_without_forecast", forecast.reaches_without_forecast_job, forecast_sql.REACHES_WITHOUT_FORECAST_SQL),
    ("task_tree_status", tasks.task_tree_status_job, tasks_sql.TASK_TREE_STATUS_SQL),
    ("cycle_start", tasks.cycle_start_job, tasks_sql.CYCLE_START_SQL),
    ("unmatched_gauge_series", network.unmatched_gauge_series_job, network_sql.UNMATCHED_GAUGE_SERIES_SQL),
]

# Jobs that must fail on the irregular copy of the tables:
# a cycle there starts off the 3-hour record grid.
FAIL_ON_ODD = {"forecast_record_upsert"}


@pytest.fixture(scope="module")
def duck_small(sf_small):
    return oracle.duck_connection(sf_small)


@pytest.fixture(scope="module")
def duck_odd(odd_dir):
    return oracle.duck_connection(odd_dir)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_small_scale(spark, sf_small, duck_small, name, job, sql):
    assert oracle.diff(job(spark, sf_small), duck_small, sql) is None


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_irregular_rows(spark, odd_dir, duck_odd, name, job, sql):
    if name in FAIL_ON_ODD:
        with pytest.raises(Exception, match="3-hour record grid"):
            job(spark, odd_dir).collect()
        return
    assert oracle.diff(job(spark, odd_dir), duck_odd, sql) is None


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_water_balance(spark, request, folder):
    """Volumes are sums of many millions, whose last digits depend on the order of adding, so they are compared by relative size."""
    path = request.getfixturevalue(folder)
    found = {tuple(r)[:3]: tuple(r)[3:] for r in network.water_balance_job(spark, path).collect()}
    expected = {r[:3]: r[3:] for r in oracle.duck_connection(path).sql(network_sql.WATER_BALANCE_SQL).fetchall()}
    assert found.keys() == expected.keys() and found
    assert all(found[k] == pytest.approx(expected[k], rel=1e-9) for k in found)

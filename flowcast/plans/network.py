"""Jobs over the river network, the weights, the forcing and the gauges."""

from __future__ import annotations

import datetime as dt

from ..operators import balance, catchments, gauges, inflow, input_audit, quality
from ..sources import dimensions
from ..sources.members import parsed_member_rows
from ..sources.tables import read_table

GAUGE_START = dt.date(2025, 10, 1)
GAUGE_END = dt.date(2025, 12, 31)


def network_profile_job(spark, folder):
    """Size of each VPU's river network."""
    return quality.network_profile(read_table(spark, folder, "connectivity"), read_table(spark, folder, "reaches"))


def forcing_id_profile_job(spark, folder):
    """Reaches of each VPU whose flow can be and is imposed."""
    return quality.forcing_id_profile(read_table(spark, folder, "forcing_ids"), read_table(spark, folder, "connectivity"))


def water_balance_job(spark, folder):
    """Runoff into every VPU against the flow out of it, for each cycle and member."""
    tables = [read_table(spark, folder, name) for name in ("runoff", "weights", "connectivity", "member_flow")]
    return balance.water_balance(*tables[:3], parsed_member_rows(tables[3]))


def catchment_summary_job(spark, folder):
    """Outlet and whole upstream catchment of every reach of the network."""
    return catchments.catchment_summary(*(read_table(spark, folder, name) for name in ("connectivity", "reaches", "weights")))


def network_input_audit(spark, connect, basin, location, weights):
    """Contradictions between the CSV input files of every VPU, given the path or pattern of each kind of file."""
    return input_audit.network_input_audit(
        dimensions.read_connect_csv(spark, connect),
        dimensions.read_id_list_csv(spark, basin),
        dimensions.read_lat_lon_z_csv(spark, location),
        dimensions.read_weight_csv(spark, weights),
    )


def reach_extent_job(spark, folder):
    """Geographic and elevation extent of each VPU."""
    return quality.reach_extent(read_table(spark, folder, "reaches"))


def deaccumulate_runoff_job(spark, folder):
    """Per-step runoff increments of every cell and member."""
    return inflow.deaccumulate(read_table(spark, folder, "runoff"))


def inflow_from_runoff_job(spark, folder):
    """Per-reach inflow volume of every forcing member and step."""
    return inflow.inflow(read_table(spark, folder, "runoff"), read_table(spark, folder, "weights"))


def missing_member_steps_job(spark, folder):
    """Forcing steps or whole members a cycle lacks."""
    return inflow.missing_member_steps(read_table(spark, folder, "runoff"))


def gauge_to_reach_job(spark, folder):
    """Gauge service series matched to reaches."""
    return gauges.gauge_to_reach(read_table(spark, folder, "gauge_values"), read_table(spark, folder, "gauges"))


def gauge_daily_matrix_job(spark, folder):
    """Daily gauge flows in m3/s of gauges complete from October to December 2025."""
    return gauges.gauge_daily(
        read_table(spark, folder, "gauge_values"), read_table(spark, folder, "gauges"), GAUGE_START, GAUGE_END
    )


def unmatched_gauge_series_job(spark, folder):
    """Gauge service series that belong to no gauge of the list."""
    return gauges.unmatched_series(read_table(spark, folder, "gauge_values"), read_table(spark, folder, "gauges"))

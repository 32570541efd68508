"""Parsing of file and folder names of the forecast file system."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .numeric import col_of

# Cycle directory tag: eight-digit date, a dot, two-digit hour (YYYYMMDD.HH).
CYCLE_TAG = r"(\d{8})\.(\d{2})"
# Member output file: {cycle dir}/Qout_{vpu}_{member}.nc
MEMBER_OUTPUT = r"(?:^|/)(\d{8})\.(\d{2})/Qout_(\d+)_(\d+)\.nc$"
# Name ending of the high-resolution runoff file, whose member is the third dot part.
HRES_RUNOFF_SUFFIX = ".205.runoff.grib.runoff.netcdf"
ENS_RUNOFF_SUFFIX = ".runoff.nc"


def base_name(path: Column | str) -> Column:
    """Last ``/``-separated part of a path."""
    return F.element_at(F.split(col_of(path), "/"), -1)


def tag_to_timestamp(ymd: Column, hh: Column) -> Column:
    """Timestamp (without zone) of a YYYYMMDD date and HH hour given as text; NULL when invalid."""
    return F.try_make_timestamp_ntz(
        ymd.substr(1, 4).try_cast("int"),
        ymd.substr(5, 2).try_cast("int"),
        ymd.substr(7, 2).try_cast("int"),
        hh.try_cast("int"),
        F.lit(0),
        F.lit(0),
    )


def cycle_tag(name: Column | str) -> Column:
    """First YYYYMMDD.HH substring of a name, or NULL."""
    tag = F.regexp_extract(col_of(name), CYCLE_TAG, 0)
    return F.when(tag != "", tag)


def cycle_of_tag(tag: Column | str) -> Column:
    """Timestamp of a YYYYMMDD.HH tag."""
    t = col_of(tag)
    return tag_to_timestamp(t.substr(1, 8), t.substr(10, 2))


def runoff_member(name: Column | str) -> Column:
    """Member number of a runoff file name: first dot part, third for the high-resolution name."""
    n = col_of(name)
    parts = F.split(n, r"\.")
    return (
        F.when(n.endswith(HRES_RUNOFF_SUFFIX), F.element_at(parts, 3))
        .otherwise(F.element_at(parts, 1))
        .try_cast("int")
    )


def is_runoff_name(name: Column | str) -> Column:
    n = col_of(name)
    return n.endswith(ENS_RUNOFF_SUFFIX) | n.endswith(HRES_RUNOFF_SUFFIX)

"""Parsers of the forecast file-system listing ``(path, is_dir, size_bytes, modified)``.

The listing is a table like any other, so VPU discovery, input picking and
cycle parsing are filters and aggregations over it rather than directory walks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.names import (
    CYCLE_TAG,
    base_name,
    cycle_of_tag,
    cycle_tag,
    is_runoff_name,
    runoff_member,
    tag_to_timestamp,
)

INPUT_ROOT = "rapid_input"
FORCING_ROOT = "forcing"
OUTPUT_ROOT = "outputs"

# Input roles of a VPU folder: (role, case-insensitive name pattern searched anywhere, required).
INPUT_ROLES = (
    ("connect", r"rapid_connect\.csv", True),
    ("basin_ids", r"riv_bas_id.*?\.csv", True),
    ("lat_lon_z", r"comid_lat_lon_z.*?\.csv", True),
    ("weights", r"weight_ifs_48r1.*?\.csv", True),
    ("k", r"k\.csv", True),
    ("x", r"x\.csv", True),
    ("qfor", r"qfor\.csv", False),
    ("for_tot_id", r"for_tot_id\.csv", False),
    ("for_use_id", r"for_use_id\.csv", False),
)


def _children(listing: DataFrame, root: str, dirs: bool) -> DataFrame:
    """Entries directly under ``root/`` (one more path part), directories or files."""
    return listing.filter(
        (F.col("is_dir") == F.lit(dirs)) & F.col("path").rlike(rf"^{root}/[^/]+$")
    ).withColumn("name", base_name("path"))


def valid_vpus(listing: DataFrame) -> DataFrame:
    """Input folders whose name contains three consecutive ASCII digits (a search, not a full match)."""
    return (
        _children(listing, INPUT_ROOT, dirs=True)
        .filter(F.col("name").rlike("[0-9]{3}"))
        .select(F.col("name").alias("vpu_dir"))
        .distinct()
    )


def folder_files(listing: DataFrame) -> DataFrame:
    """Files directly inside an input folder: ``vpu_dir, name, path``."""
    parts = F.split(F.col("path"), "/")
    return listing.filter(
        ~F.col("is_dir") & F.col("path").rlike(rf"^{INPUT_ROOT}/[^/]+/[^/]+$")
    ).select(F.element_at(parts, 2).alias("vpu_dir"), F.element_at(parts, 3).alias("name"), "path")


def parse_member_number(listing: DataFrame) -> DataFrame:
    """Member number of every runoff file under ``forcing/``."""
    files = listing.filter(~F.col("is_dir") & F.col("path").startswith(f"{FORCING_ROOT}/"))
    files = files.withColumn("name", base_name("path")).filter(is_runoff_name("name"))
    return files.select("path", runoff_member("name").alias("ensemble"))


def cycle_directories(listing: DataFrame) -> DataFrame:
    """Directories directly under ``forcing/`` or ``outputs/`` with their first YYYYMMDD.HH tag (NULL if none)."""
    dirs = listing.filter(
        F.col("is_dir") & F.col("path").rlike(rf"^({FORCING_ROOT}|{OUTPUT_ROOT})/[^/]+$")
    ).withColumn("name", base_name("path"))
    return dirs.withColumn("cycle_tag", cycle_tag("name"))


def parse_cycle(listing: DataFrame) -> DataFrame:
    """Cycle of each forecast directory; directories without a tag are left out (see ``unparsed_cycle_dirs``)."""
    dirs = cycle_directories(listing).filter(F.col("cycle_tag").isNotNull())
    return dirs.select("path", "cycle_tag", cycle_of_tag("cycle_tag").alias("cycle"))


def unparsed_cycle_dirs(listing: DataFrame) -> DataFrame:
    """Forecast directories whose name holds no YYYYMMDD.HH tag: the error report of ``parse_cycle``."""
    return cycle_directories(listing).filter(F.col("cycle_tag").isNull()).select("path")


def forcing_cycles(listing: DataFrame) -> DataFrame:
    """Distinct cycle timestamps of the directories directly under ``forcing/``."""
    return (
        parse_cycle(listing)
        .filter(F.col("path").startswith(f"{FORCING_ROOT}/") & F.col("cycle").isNotNull())
        .select("cycle")
        .distinct()
    )


def pick_inputs(listing: DataFrame) -> DataFrame:
    """The input file of every role in every VPU folder, by case-insensitive name search.

    One row per folder and role; ``path`` is the smallest matching path by
    code point; ``ok`` is false only when a required role has no file.
    Each role is a conditional minimum over the folder's files with a literal
    pattern, so the search stays in generated code.
    """
    files = folder_files(listing)
    picks = files.groupBy("vpu_dir").agg(
        *[F.min(F.when(F.col("name").rlike(f"(?i){pat}"), F.col("path"))).alias(role) for role, pat, _ in INPUT_ROLES]
    )
    folders = valid_vpus(listing).join(picks, "vpu_dir", "left")
    roles = F.array(
        *[
            F.struct(F.lit(role).alias("role"), F.col(role).alias("path"), F.lit(req).alias("required"))
            for role, _, req in INPUT_ROLES
        ]
    )
    out = folders.select("vpu_dir", F.inline(roles))
    return out.withColumn("ok", ~(F.col("required") & F.col("path").isNull()))


def missing_required_inputs(picks: DataFrame) -> DataFrame:
    """VPU folders that fail because a required role has no file."""
    return picks.filter(~F.col("ok")).groupBy("vpu_dir").agg(F.sort_array(F.collect_list("role")).alias("missing_roles"))


def member_catalog(listing: DataFrame) -> DataFrame:
    """(cycle, vpu) pairs with a high-resolution member output and the combined file expected for each."""
    pat = rf"^{OUTPUT_ROOT}/({CYCLE_TAG})/Qout_([0-9]+)_52\.nc$"
    files = listing.filter(~F.col("is_dir") & F.col("path").rlike(pat))
    tag = F.regexp_extract("path", pat, 1)
    vpu_text = F.regexp_extract("path", pat, 4)
    return (
        files.select(
            tag_to_timestamp(F.regexp_extract("path", pat, 2), F.regexp_extract("path", pat, 3)).alias("cycle"),
            vpu_text.try_cast("int").alias("vpu"),
            F.concat(F.lit(f"{OUTPUT_ROOT}/"), tag, F.lit("/Qout_"), vpu_text, F.lit(".nc")).alias("expected_file"),
        )
        .groupBy("cycle", "vpu")
        .agg(F.min("expected_file").alias("expected_file"))
    )


def qinit_files(listing: DataFrame, folders: DataFrame) -> DataFrame:
    """State files ``Qinit_YYYYMMDDHH.nc`` (exact case) directly inside the VPU folders."""
    pat = r"^Qinit_([0-9]{8})([0-9]{2})\.nc$"
    files = folder_files(listing).join(folders, "vpu_dir", "left_semi").filter(F.col("name").rlike(pat))
    return files.select(
        "vpu_dir",
        "path",
        tag_to_timestamp(F.regexp_extract("name", pat, 1), F.regexp_extract("name", pat, 2)).alias("state_time"),
    )


def seasonal_files(listing: DataFrame, folders: DataFrame) -> DataFrame:
    """Smallest ``seasonal_qinit*.nc`` path of each VPU folder."""
    files = folder_files(listing).join(folders, "vpu_dir", "left_semi")
    files = files.filter(F.col("name").rlike(r"^seasonal_qinit.*\.nc$"))
    return files.groupBy("vpu_dir").agg(F.min("path").alias("seasonal_path"))

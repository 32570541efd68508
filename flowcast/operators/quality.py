"""Data-quality checks: network size, extents, reconciliation, file axes, missing steps, comparisons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage, work_folder
from .joins import attach_group_values

STEP_SECONDS_ENS = 10800  # members 1..51 every 3 hours
STEP_SECONDS_HRES = 3600  # member 52 hourly
HORIZON_H_ENS = 360
HORIZON_H_HRES = 240


def network_profile(connect: DataFrame, reaches: DataFrame) -> DataFrame:
    """Connectivity rows, largest upstream count and basin reaches per VPU (0 where a side is empty)."""
    a = connect.groupBy("vpu").agg(F.count("*").alias("n_connect"), F.max("n_up").alias("max_n_up"))
    b = reaches.groupBy(F.col("vpucode").alias("vpu")).agg(F.count("*").alias("n_basin"))
    out = a.join(b, "vpu", "full")
    return out.select(
        "vpu",
        F.coalesce("n_connect", F.lit(0)).cast("long").alias("n_connect"),
        F.coalesce("max_n_up", F.lit(0)).cast("int").alias("max_n_up"),
        F.coalesce("n_basin", F.lit(0)).cast("long").alias("n_basin"),
        F.lit(0).cast("long").alias("n_forcing"),
    )


def reach_extent(reaches: DataFrame) -> DataFrame:
    """Bounds of latitude, longitude and elevation per VPU (NULLs ignored)."""
    return reaches.groupBy(F.col("vpucode").alias("vpu")).agg(
        F.min("lat").alias("min_lat"),
        F.max("lat").alias("max_lat"),
        F.min("lon").alias("min_lon"),
        F.max("lon").alias("max_lon"),
        F.min("elevation").alias("min_elevation"),
        F.max("elevation").alias("max_elevation"),
    )


def forecast_reaches(clean: DataFrame) -> DataFrame:
    """Distinct (vpu, rivid) of clean member rows."""
    return clean.select("vpu", "rivid").distinct()


def reaches_without_location(clean: DataFrame, reaches: DataFrame) -> DataFrame:
    """Forecast reaches that have no row in the stream master table."""
    return forecast_reaches(clean).join(reaches.select(F.col("linkno").alias("rivid")), "rivid", "left_anti")


def add_lat_lon_z(clean: DataFrame, reaches: DataFrame) -> DataFrame:
    """Latitude, longitude and elevation of every forecast reach.

    Fails when some forecast reach has no location, and names a table in the
    checkpoint folder that lists all of them.
    """
    missing = reaches_without_location(clean, reaches)
    if not missing.isEmpty():
        path = work_folder(clean.sparkSession, "reaches-without-location")
        missing.write.parquet(path)
        raise ValueError(f"forecast reaches without a location; all of them are listed in {path}")
    loc = reaches.select(F.col("linkno").alias("rivid"), "lat", "lon", F.col("elevation").alias("z"))
    return forecast_reaches(clean).join(loc, "rivid", "inner").select("vpu", "rivid", "lat", "lon", "z")


def unmatched_flow_reaches(clean: DataFrame, connect: DataFrame) -> DataFrame:
    """Reaches with flow but no connectivity row (``flow_only``) and network reaches without flow (``network_only``)."""
    flow = forecast_reaches(clean)
    net = connect.select("vpu", "rivid")
    flow_only = flow.join(net.select("rivid"), "rivid", "left_anti").withColumn("side", F.lit("flow_only"))
    net_only = net.join(flow.select("rivid"), "rivid", "left_anti").withColumn("side", F.lit("network_only"))
    return flow_only.unionByName(net_only).select("vpu", "rivid", "side").distinct()


def step_seconds(ensemble) -> F.Column:
    return F.when(F.col(ensemble) < 52, F.lit(STEP_SECONDS_ENS)).otherwise(F.lit(STEP_SECONDS_HRES))


def chronometry(members: DataFrame) -> DataFrame:
    """Output step and horizon of each member (column ``ensemble``): 3 h to 360 h below 52, hourly to 240 h for 52."""
    ens = F.col("ensemble") < 52
    return members.withColumns(
        {
            "step_seconds": F.when(ens, F.lit(STEP_SECONDS_ENS)).otherwise(F.lit(STEP_SECONDS_HRES)),
            "horizon_hours": F.when(ens, F.lit(HORIZON_H_ENS)).otherwise(F.lit(HORIZON_H_HRES)),
        }
    )


def sim_length(clean: DataFrame) -> DataFrame:
    """Time steps of each member output (distinct times) times the member's step length."""
    n = clean.groupBy("cycle", "vpu", "ensemble").agg(F.countDistinct("time").alias("n_steps"))
    s = step_seconds("ensemble").cast("int")
    return n.select(
        "cycle",
        "vpu",
        "ensemble",
        F.col("n_steps").cast("long").alias("n_steps"),
        s.alias("step_seconds"),
        (F.col("n_steps") * s).cast("long").alias("total_seconds"),
    )


def time_axis_valid(member_flow: DataFrame) -> DataFrame:
    """Whether each delivered file's time axis has two times increasing from the first to the second.

    The distinct times of one file are bounded by its forecast horizon, so
    the two smallest come from a short sorted array of the de-duplicated times.
    """
    times = member_flow.select("source_file", "time").distinct()
    two = times.groupBy("source_file").agg(F.slice(F.array_sort(F.collect_list("time")), 1, 2).alias("t"))
    first = F.element_at("t", 1)
    second = F.try_element_at("t", F.lit(2))
    step = F.timestamp_diff("SECOND", first, second)
    return two.select(
        "source_file",
        first.alias("first_time"),
        step.cast("long").alias("step_seconds"),
        F.coalesce(step > 0, F.lit(False)).alias("valid"),
    )


BITS = 64
MOST_STEPS = max(HORIZON_H_ENS * 3600 // STEP_SECONDS_ENS, HORIZON_H_HRES * 3600 // STEP_SECONDS_HRES)


def step_bitmaps(rows: DataFrame) -> DataFrame:
    """``(cycle, vpu, ensemble, rivid, steps)``: one bit for each expected step that a member has for a reach, in words of 64 bits.

    The bits of a reach and member are put together before the shuffle, which
    then carries one short row for each instead of all their time steps.
    """
    seconds = F.timestamp_diff("SECOND", F.col("cycle"), F.col("time"))
    rows = rows.withColumns({"_seconds": seconds, "_length": step_seconds("ensemble")})
    rows = rows.withColumn("_k", F.when(F.col("_seconds") % F.col("_length") == 0, F.floor(F.col("_seconds") / F.col("_length")) - 1))
    word = lambda w: F.expr(f"bit_or(CASE WHEN _k >= {w * BITS} AND _k < {(w + 1) * BITS} THEN shiftleft(1L, CAST(_k % {BITS} AS INT)) ELSE 0L END)")
    words = [word(w) for w in range(-(-MOST_STEPS // BITS))]
    names = [f"_w{k}" for k in range(len(words))]
    out = rows.groupBy("cycle", "vpu", "ensemble", "rivid").agg(*[w.alias(n) for w, n in zip(words, names)])
    return out.select("cycle", "vpu", "ensemble", "rivid", F.array(*names).alias("steps"))


def missing_flow_steps(rows: DataFrame) -> DataFrame:
    """Expected ``(cycle, vpu, ensemble, rivid, time)`` that no delivery provided, from parsed member rows.

    Expected reaches of a (cycle, vpu) are those with any row there; expected
    members those present there; expected times follow the member's step and
    horizon. A step counts as there also without a flow. Only the missing
    steps are ever written out as rows.
    """
    bitmaps = cut_lineage(step_bitmaps(rows))
    members = bitmaps.groupBy("cycle", "vpu").agg(F.collect_set("ensemble").alias("members"))
    reaches = bitmaps.groupBy("cycle", "vpu", "rivid").agg(F.map_from_entries(F.collect_list(F.struct("ensemble", "steps"))).alias("steps"))
    pairs = attach_group_values(reaches, members, ["cycle", "vpu"]).select("cycle", "vpu", "rivid", "steps", F.explode("members").alias("ensemble"))
    nothing = F.array_repeat(F.lit(0).cast("long"), -(-MOST_STEPS // BITS))
    pairs = pairs.withColumn("steps", F.coalesce(F.try_element_at("steps", F.col("ensemble")), nothing))
    pairs = pairs.withColumns({"_length": step_seconds("ensemble"), "_horizon": F.when(F.col("ensemble") < 52, HORIZON_H_ENS).otherwise(HORIZON_H_HRES) * 3600})
    n = F.floor(F.col("_horizon") / F.col("_length")).cast("int")
    there = F.aggregate("steps", F.lit(0), lambda total, w: total + F.bit_count(w))
    pairs = pairs.withColumn("_n", n).where(there < F.col("_n"))
    gaps = F.expr(f"filter(sequence(0, _n - 1), k -> shiftrightunsigned(steps[CAST(floor(k / {BITS}) AS INT)], k % {BITS}) & 1L = 0L)")
    at = F.col("cycle") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), ((F.col("k") + 1) * F.col("_length")).cast("decimal(18,6)"))
    return pairs.select("cycle", "vpu", "ensemble", "rivid", "_length", F.explode(gaps).alias("k")).select("cycle", "vpu", "ensemble", "rivid", at.alias("time"))


def series_fingerprints(flow: DataFrame) -> DataFrame:
    """``(rivid, fingerprint)``: a checksum of all rows of a reach, whatever their order."""
    q = F.col("qout").cast("double")
    row = lambda seed: F.xxhash64(F.lit(seed), "time", F.isnan(q), F.nanvl(q, F.lit(0.0)))
    # Sums wrap around in 64 bits, so they run as decimals of the high and low halves.
    half = lambda h, k: F.sum(h.bitwiseAND(0xFFFFFFFF) if k else F.shiftright(h, 32))
    sums = [half(row(seed), k) for seed in (1, 2) for k in (0, 1)]
    return flow.groupBy("rivid").agg(F.struct(F.count("*"), *sums).alias("fingerprint"))


def compare_flows(a: DataFrame, b: DataFrame) -> DataFrame:
    """Compare two flow tables ``(rivid, time, qout)`` reach by reach.

    Fails when the reach sets differ. Values align on (rivid, time); a time on
    one side only is a difference; NaN equals NaN; rows count once. ``decimals``
    is the largest n in 7..1 with every absolute difference below 1.5 * 10**-n,
    else 0. Checksums find the series that may differ, and only their rows
    are shuffled and compared.
    """
    prints = [series_fingerprints(x).withColumnRenamed("fingerprint", name) for x, name in ((a, "a"), (b, "b"))]
    reaches = cut_lineage(prints[0].join(prints[1], "rivid", "full").select("rivid", (F.col("a").isNull() | F.col("b").isNull()).alias("one_side"), (F.col("a") != F.col("b")).alias("changed")))
    n_reaches, n_only = reaches.agg(F.count("*"), F.count_if("one_side")).first()
    if n_only:
        raise ValueError(f"the two flow tables hold different reach sets ({n_only} reaches on one side only)")
    suspects = reaches.where("changed").select("rivid")

    def prep(df: DataFrame, name: str) -> DataFrame:
        rows = df.select("rivid", "time", F.col("qout").cast("double").alias(name))
        return rows.join(suspects, "rivid", "left_semi").distinct()

    j = prep(a, "qa").join(prep(b, "qb"), ["rivid", "time"], "full")
    qa, qb = F.col("qa"), F.col("qb")
    both_nan = F.isnan(qa) & F.isnan(qb)
    one_sided = qa.isNull() != qb.isNull()
    nan_vs_num = (F.isnan(qa) != F.isnan(qb)) & qa.isNotNull() & qb.isNotNull()
    inf = F.lit(float("inf"))
    diff = (
        F.when(one_sided | nan_vs_num, inf)
        .when(both_nan | (qa.isNull() & qb.isNull()), F.lit(0.0))
        .otherwise(F.abs(qa - qb))
    )
    per = j.groupBy("rivid").agg(F.max(diff).alias("d"))
    tot = per.agg(
        F.lit(n_reaches).alias("n_reaches"),
        F.count(F.when(F.col("d") > 0, 1)).alias("n_diff_series"),
        F.max("d").alias("max_diff"),
    )
    decimals = F.lit(0)
    for n in range(1, 8):
        decimals = F.when(F.coalesce(F.col("max_diff"), F.lit(0.0)) < F.lit(1.5 * 10 ** (-n)), F.lit(n)).otherwise(decimals)
    return tot.select(
        F.col("n_reaches").cast("long").alias("n_reaches"),
        F.col("n_diff_series").cast("long").alias("n_diff_series"),
        decimals.cast("int").alias("decimals"),
        (F.col("n_diff_series") == 0).alias("same"),
    )


def comparable(column: str, decimals: int) -> Column:
    """A value as text: numbers, also those in text, by their single-precision value rounded half-to-even; others as they are."""
    number = F.col(column).try_cast("float").cast("double")
    return F.coalesce(F.rint(number * F.lit(float(10**decimals))).cast("string"), F.col(column).cast("string"))


def compare_tables(a: DataFrame, b: DataFrame, key: list[str], decimals: int = 2) -> DataFrame:
    """Generic check of two tables for equal shape, header, keys and values; ``key`` names columns of ``a``.

    Columns are compared by their place, so a renamed column is a difference
    of the header alone. Rows align on the key, which must be equal as it is
    written. Numbers are equal when they round to the same ``decimals``, other
    values when they are the same; null equals null.
    """
    same_header = a.columns == b.columns
    shared = a.columns[: min(len(a.columns), len(b.columns))]
    values = [c for c in shared if c not in key]
    b = b.toDF(*shared, *[f"_more_{k}" for k in range(len(b.columns) - len(shared))])
    if missing := [c for c in key if c not in shared]:
        raise ValueError(f"a key column has no counterpart: {', '.join(missing)}")
    side = lambda df, name: df.select(*[F.col(c).cast("string").alias(c) for c in key], *[comparable(c, decimals).alias(f"{name}_{c}") for c in values], F.lit(1).alias(f"_{name}"))
    # Rows that repeat a key meet one to one, in order of their values.
    nth = lambda name: F.row_number().over(Window.partitionBy(*key).orderBy(*[f"{name}_{c}" for c in values], f"_{name}"))
    j = side(a, "a").withColumn("_nth", nth("a")).join(side(b, "b").withColumn("_nth", nth("b")), [*key, "_nth"], "full")
    mismatch = F.lit(False)
    for c in values:
        mismatch = mismatch | ~F.col(f"a_{c}").eqNullSafe(F.col(f"b_{c}"))
    key_only = F.col("_a").isNull() | F.col("_b").isNull()
    counts = j.agg(
        F.count("_a").alias("rows_a"),
        F.count("_b").alias("rows_b"),
        F.count_if(key_only).alias("key_mismatches"),
        F.count_if(~key_only & mismatch).alias("value_mismatches"),
    )
    same_shape = (F.col("rows_a") == F.col("rows_b")) & F.lit(len(a.columns) == len(b.columns))
    same_key = F.col("key_mismatches") == 0
    return counts.select(
        "rows_a",
        "rows_b",
        F.lit(same_header).alias("same_header"),
        same_shape.alias("same_shape"),
        same_key.alias("same_key"),
        "key_mismatches",
        "value_mismatches",
        (same_shape & F.lit(same_header) & same_key & (F.col("value_mismatches") == 0)).alias("same"),
    )


def forcing_id_profile(forcing_ids: DataFrame, connect: DataFrame) -> DataFrame:
    """Reaches of each VPU whose flow can be imposed (``for_tot``) and is imposed (``for_use``), and those that fit neither list nor network.

    Every VPU of the lists or the network has a row; a VPU without lists counts 0.
    """
    listed = forcing_ids.groupBy("vpu", "rivid").agg(*[F.count_if(F.col("list_name") == n).alias(n) for n in ("for_tot", "for_use")])
    listed = listed.where("for_tot + for_use > 0")
    network = connect.select("vpu", "rivid", F.lit(1).alias("known")).distinct()
    rows = listed.join(network, ["vpu", "rivid"], "left")
    vpus = forcing_ids.select("vpu").unionByName(connect.select("vpu")).distinct()
    counts = rows.groupBy("vpu").agg(
        F.sum("for_tot").alias("n_for_tot"),
        F.sum("for_use").alias("n_for_use"),
        F.count_if(F.expr("for_use > 0 AND for_tot = 0")).alias("n_not_available"),
        F.count_if(F.expr("known IS NULL")).alias("n_not_in_network"),
    )
    return vpus.join(counts, "vpu", "left").fillna(0)

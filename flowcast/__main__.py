"""Command line: run one job over a folder of tables.

    python -m flowcast list
    python -m flowcast run map_style_table /data/forecast --out /data/products/map --partition cycle vpu
    python -m flowcast cycle /data/forecast /data/products [--cycle 2026-06-01T00]
"""

from __future__ import annotations

import argparse
import datetime as dt

from .plans import forecast, history, listing, network

MODULES = (forecast, history, listing, network)


def jobs() -> dict:
    """Every ``*_job`` function of the plan modules, by name without the suffix."""
    out = {}
    for module in MODULES:
        for name in dir(module):
            if name.endswith("_job") and callable(getattr(module, name)):
                out[name[: -len("_job")]] = getattr(module, name)
    return out


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="flowcast")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("folder", help="folder with one Parquet table per input")
    run.add_argument("--out", help="write the result as Parquet here (default: show 20 rows)")
    run.add_argument("--partition", nargs="*", default=[], help="partition columns of the written table")
    cycle = sub.add_parser("cycle", help="run the forecast cycle end to end and write all products")
    cycle.add_argument("folder")
    cycle.add_argument("out_root")
    cycle.add_argument("--cycle", help="one cycle, e.g. 2026-06-01T00 (default: all cycles)")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(jobs()):
            print(name)
        return

    from pyspark.sql import SparkSession

    spark = (
        SparkSession.builder.appName(f"flowcast-{args.command}")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    if args.command == "run":
        df = jobs()[args.job](spark, args.folder)
        if args.out:
            from .sinks import write_partitioned

            if args.partition:
                write_partitioned(df, args.out, args.partition)
            else:
                df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(20, truncate=False)
    else:
        when = dt.datetime.strptime(args.cycle, "%Y-%m-%dT%H") if args.cycle else None
        summary = forecast.daily_forecast_cycle(spark, args.folder, args.out_root, when)
        summary.write.mode("overwrite").parquet(f"{args.out_root.rstrip('/')}/summary")
        print(f"row counts of all products: {args.out_root.rstrip('/')}/summary")


if __name__ == "__main__":
    main()

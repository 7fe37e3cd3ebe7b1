"""Run one named report or job from the command line.

    python -m adlens <query> <input-folder> [--output PATH] [--show N]

``<query>`` is any function of ``adlens.queries`` (for example
``campaign_daily_kpis``, ``full_refresh`` or ``stream_channel_daily_kpis``).
With ``--output`` the result is written as Parquet to a new folder; otherwise
its first rows are printed. Cluster settings come from ``spark-submit`` or
the environment as usual; the session time zone is set to UTC.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from adlens import queries


def available() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(queries, inspect.isfunction)
                  if fn.__module__ == queries.__name__ and not name.startswith("_"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m adlens", description=__doc__.splitlines()[0])
    parser.add_argument("query", choices=available())
    parser.add_argument("folder", help="folder holding the raw inputs")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --output")
    args = parser.parse_args(argv)
    spark = (SparkSession.builder.appName(f"adlens {args.query}")
             .config("spark.sql.session.timeZone", "UTC").getOrCreate())
    result = getattr(queries, args.query)(spark, args.folder)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()

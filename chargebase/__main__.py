"""Command-line runner: ``python -m chargebase <job> <source_dir> <output_path>``.

Runs one job from :mod:`chargebase.plans.jobs` over the landed tables in ``source_dir`` and
writes its result to ``output_path`` as Parquet (``--format csv`` for a headered CSV export).
``python -m chargebase --list`` prints the available jobs."""

from __future__ import annotations

import argparse
import inspect
import sys

from chargebase.plans import jobs
from chargebase.session import build_session
from chargebase.sources import tables


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "source_dir"]
        and name not in ("run_cleaning", "write_stations_table", "import_station_exports")
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="chargebase", description="Run one chargebase job and store its result.")
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("source_dir", nargs="?", help="folder holding the landed tables")
    parser.add_argument("output", nargs="?", help="where to write the result")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--master", default=None, help="Spark master (default: from the environment)")
    parser.add_argument("--stations", metavar="PATH", help="stored stations table that reports read instead of the landings")
    parser.add_argument("--cleaned", metavar="PATH", help="stored cleaned layer that dashboards read instead of the landings")
    parser.add_argument("--select", metavar="FILTER=A,B", action="append", default=[], help="members of a dashboard filter, such as county=Pest,Heves")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list:
        for name, fn in sorted(registry.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if not (args.job and args.source_dir and args.output) or args.job not in registry:
        parser.error("give a known job, a source folder and an output path (see --list)")
    selection = {name: members.split(",") for name, _, members in (s.partition("=") for s in args.select)}
    given = {"stations_table": args.stations, "cleaned_table": args.cleaned, "selection": selection}
    given = {name: value for name, value in given.items() if value}
    if unknown := set(given) - set(inspect.signature(registry[args.job]).parameters):
        parser.error(f"{args.job} takes no {', '.join(sorted(unknown))}")
    result = registry[args.job](build_session(args.master), args.source_dir, **given)
    if args.format == "csv":
        tables.write_csv(result, args.output)
    else:
        tables.write_parquet(result, args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())

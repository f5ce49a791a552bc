"""Run one job from the command line.

    python -m agora reviews.pessimistic_users /data/tables --out /shared/results/pessimists
    spark-submit --py-files agora.zip -m agora posts.daily_top_poster /data/tables --out ...

The job is ``<module>.<function>`` of ``agora.plans`` and reads the Parquet tables
in the data folder.  Its result is written as Parquet to ``--out`` (refusing an
existing folder); with ``--show N`` the first N rows are printed instead.
``--list`` prints the available jobs.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil

import agora.plans
from agora.session import build_session


def available_jobs() -> list[str]:
    """``module.function`` names of the jobs that take ``(spark, data_dir)``."""
    names = []
    for info in pkgutil.iter_modules(agora.plans.__path__):
        if info.name.startswith("_"):
            continue
        module = importlib.import_module(f"agora.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (fn.__module__ == module.__name__ and not name.startswith("_")
                    and params[:2] == ["spark", "data_dir"]):
                names.append(f"{info.name}.{name}")
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m agora", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?", help="module.function of agora.plans")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="folder to write the result to, as Parquet")
    parser.add_argument("--show", type=int, help="print this many result rows instead")
    parser.add_argument("--master", help="Spark master when not set by spark-submit")
    parser.add_argument("--shuffle-partitions", type=int,
                        help="spark.sql.shuffle.partitions for this run")
    parser.add_argument("--list", action="store_true", help="list the available jobs")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(available_jobs()))
        return
    if not args.job or not args.data_dir or (args.out is None and args.show is None):
        parser.error("give a job, a data folder and --out or --show")
    module_name, _, fn_name = args.job.partition(".")
    job = getattr(importlib.import_module(f"agora.plans.{module_name}"), fn_name)
    spark = build_session(args.master, app_name=f"agora {args.job}",
                          shuffle_partitions=args.shuffle_partitions)
    result = job(spark, args.data_dir)
    if args.out:
        result.write.mode("error").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()

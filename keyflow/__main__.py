"""Run one job over a folder of log tables and write its result as Parquet.

    python -m keyflow bank_balance_job /data/logs /data/out/balances
    python -m keyflow --list

The Spark master and resources come from the usual Spark configuration
(``spark-defaults.conf`` or ``PYSPARK_SUBMIT_ARGS``).

The jobs are the public ``(spark, folder)`` functions of ``keyflow.plans``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from keyflow.plans import colors, consumers, ledger, messages, posts, purchases, words
from keyflow.session import configure

MODULES = [words, colors, ledger, purchases, posts, messages, consumers]


def jobs() -> dict:
    """Every public function of the plan modules that takes (spark, folder)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run the named job."""
    parser = argparse.ArgumentParser(prog="keyflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("logs", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("out", nargs="?", help="output folder (Parquet)")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return
    if args.job not in available or not args.logs or not args.out:
        parser.error(f"usage: keyflow JOB LOGS OUT, with JOB one of: {', '.join(sorted(available))}")
    spark = configure(SparkSession.builder.appName(f"keyflow-{args.job}").getOrCreate())
    available[args.job](spark, args.logs).write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()

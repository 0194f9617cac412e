"""Run a batch job and write its result as Parquet.

    python -m tidemark list
    python -m tidemark <job> <tables folder> <output folder>

A job is any function of ``tidemark.plans`` taking a session and the folder
holding the input tables, e.g. ``reports.daily_active_users``.
"""

from __future__ import annotations

import importlib
import inspect
import sys

MODULES = ("archive", "history", "ingest", "journeys", "landing", "offsets", "quality", "reports", "serving", "status")


def jobs() -> dict[str, object]:
    found = {}
    for name in MODULES:
        module = importlib.import_module(f"tidemark.plans.{name}")
        for fname, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not fname.startswith("_") and params == ["spark", "data_dir"]:
                found[f"{name}.{fname}"] = fn
    return found


def main(argv: list[str]) -> int:
    available = jobs()
    if not argv or argv[0] == "list":
        for name, fn in sorted(available.items()):
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0
    if len(argv) != 3 or argv[0] not in available:
        print(__doc__)
        return 2
    from pyspark.sql import SparkSession

    from tidemark import session

    spark = session.prepare(SparkSession.builder.appName(f"tidemark-{argv[0]}").getOrCreate())
    available[argv[0]](spark, argv[1]).write.mode("errorifexists").parquet(argv[2])
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))

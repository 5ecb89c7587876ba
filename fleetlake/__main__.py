"""Run one fleetlake query or job from the command line.

    python -m fleetlake <name> <tables_dir> [output_dir]

Queries print their first rows; with an output folder the result is written
there as Parquet.  Layer jobs write under the session's shared checkpoint
folder unless the job itself takes an output path.
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from fleetlake.plans import analytics, feeds, layers, marts


def _jobs():
    out = {}
    for module in (marts, analytics, feeds, layers):
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_"):
                params = fn.__code__.co_varnames[: fn.__code__.co_argcount]
                if params[:2] == ("spark", "tables_dir"):
                    out[name] = fn
    return out


def main(argv: list[str]) -> int:
    jobs = _jobs()
    if len(argv) < 2 or argv[0] not in jobs:
        print(__doc__)
        print("names:", ", ".join(sorted(jobs)))
        return 2
    spark = SparkSession.builder.appName(f"fleetlake-{argv[0]}").getOrCreate()
    df = jobs[argv[0]](spark, argv[1])
    if len(argv) > 2:
        df.write.mode("errorifexists").parquet(argv[2])
    else:
        df.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))

"""Command line: run one geosnap job over a folder of tables.

    python -m geosnap snapshots_typed /data/telemetry --out /shared/geosnap/typed
    python -m geosnap --list

The job's result is written as Parquet to ``--out`` (jobs that write their
own tables also put them there). Spark settings come from the usual
``spark-submit`` options; ``spark.checkpoint.dir`` must name a shared folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from geosnap import streaming
from geosnap.plans import feed, messages, readings, reports, sensors
from geosnap.session import build_session

JOB_MODULES = (messages, readings, feed, sensors, reports, streaming)


def available_jobs() -> dict:
    """Every public function of the job modules that takes (spark, tables_dir, ...)."""
    jobs = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            names = [p.name for p in params]
            rest_have_defaults = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if names[:2] == ["spark", "tables_dir"] and rest_have_defaults:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="geosnap", description="Run one geosnap job over a folder of tables.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="folder for the job's result (and its own tables)")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").split("\n")[0]
            print(f"{name:32s} {doc}")
        return 0
    if args.job not in jobs or not args.tables_dir or not args.out:
        parser.error("give a known job, a tables folder and --out")
    spark = build_session(app_name=f"geosnap-{args.job}")
    if not spark.conf.get("spark.checkpoint.dir", None) and not spark.sparkContext.getCheckpointDir():
        # The output folder the user named serves as the shared folder for this run.
        spark.conf.set("spark.checkpoint.dir", f"{args.out}/checkpoints")
        spark.sparkContext.setCheckpointDir(f"{args.out}/checkpoints")
    fn = jobs[args.job]
    kwargs = {"out_dir": f"{args.out}/work"} if "out_dir" in inspect.signature(fn).parameters else {}
    result = fn(spark, args.tables_dir, **kwargs)
    result.write.mode("overwrite").parquet(f"{args.out}/result")
    return 0


if __name__ == "__main__":
    sys.exit(main())

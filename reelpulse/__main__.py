"""Run one job from the command line and write its result as Parquet.

    python -m reelpulse JOB DATA_DIR OUTPUT [--master local[8]]
                        [--checkpoint-dir DIR] [--conf key=value ...]
                        [--table TABLE] [--work DIR]

``JOB`` is a job name such as ``mentions_vs_success`` or
``box_office_weekly``; ``python -m reelpulse --list`` prints them all.  Jobs that
keep a lasting table take its place with ``--table``, and those that resume
where the last start stopped keep their state in ``--work``.
"""

from __future__ import annotations

import argparse
import inspect

from reelpulse.plans import (audience_reports, film_history, film_links, flagship, mention_reports, message_jobs,
                             page_jobs, post_reports, serving_jobs, stream_jobs)
from reelpulse.session import build_session

MODULES = [flagship, mention_reports, post_reports, message_jobs, page_jobs, stream_jobs,
           serving_jobs, film_links, film_history, audience_reports]


def jobs() -> dict:
    """Every public function of the job modules that takes (spark, data_dir)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m reelpulse", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--master", default=None)
    parser.add_argument("--checkpoint-dir", default=None,
                        help="shared folder for checkpoints and written tables")
    parser.add_argument("--conf", action="append", default=[], help="extra key=value settings")
    parser.add_argument("--table", default=None, help="lasting table that the job creates or continues")
    parser.add_argument("--work", default=None, help="folder that keeps a job's state between starts")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return
    if args.job not in available or not args.data_dir or not args.output:
        parser.error("give a known JOB, DATA_DIR and OUTPUT (see --list)")
    kept = {name: value for name, value in (("table", args.table), ("work", args.work)) if value}
    if not kept.keys() <= inspect.signature(available[args.job]).parameters.keys():
        parser.error(f"{args.job} does not take " + " and ".join(f"--{name}" for name in kept))
    conf = dict(item.split("=", 1) for item in args.conf)
    if args.checkpoint_dir:
        conf["spark.checkpoint.dir"] = args.checkpoint_dir
    spark = build_session(args.master, conf=conf)
    available[args.job](spark, args.data_dir, **kept).write.mode("overwrite").parquet(args.output)
    spark.stop()


if __name__ == "__main__":
    main()

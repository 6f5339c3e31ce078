"""Run one job, or report on any selection, and store the result as Parquet.

    python -m rallylytics --list
    python -m rallylytics attack_report /data/tables /data/out/attack_report
    python -m rallylytics dashboard_selection_counts /data/tables /data/counts
    python -m rallylytics report serve /data/counts /data/out/serve --team "Harbor Orcas" --rotation 1 2 --crunch yes

``report`` answers the attack, reception and serve reports and the serve points (``points``) from
stored counts or facts, or from a folder of tables with ``--source live`` or ``archive``. Whatever is
not chosen is included. The session comes from the environment (``spark-submit`` settings or
a local session); ``spark.checkpoint.dir`` must name a folder every executor can reach.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from rallylytics.operators.reports import attack_report, reception_report, serve_points, serve_report
from rallylytics.operators.selection import select_facts
from rallylytics.plans import analytics, archive, dashboard, live, refresh

JOB_MODULES = (live, archive, analytics, dashboard, refresh)
REPORTS = {"attack": attack_report, "reception": reception_report, "serve": serve_report, "points": serve_points}
#: Jobs that lay out their own table in the folder they are given.
STORED_BY_JOB = ("ingest_scout_files", "dashboard_selection_counts", "refresh_archive_facts")


def available_jobs() -> dict:
    jobs = {}
    for module in JOB_MODULES:
        for attribute in dir(module):
            if attribute.endswith("_job"):
                jobs[attribute[: -len("_job")]] = getattr(module, attribute)
    return jobs


def report_main(argv: list[str]) -> int:
    """``report``: one of the dashboard's reports for the teams, opponents, rotations and crunch flags chosen."""
    parser = argparse.ArgumentParser(prog="rallylytics report", description=report_main.__doc__)
    parser.add_argument("report", choices=sorted(REPORTS))
    parser.add_argument("input", help="folder of stored counts or facts, or of tables with --source")
    parser.add_argument("output", help="new folder for the result")
    parser.add_argument("--source", choices=["stored", "live", "archive"], default="stored")
    parser.add_argument("--team", nargs="+", help="teams to add up; each team on its own when left out")
    parser.add_argument("--opponent", nargs="+")
    parser.add_argument("--rotation", nargs="+", type=int)
    parser.add_argument("--crunch", choices=["yes", "no"], help="only rallies late in a set, or only others")
    parser.add_argument("--crunch-rule", choices=["literal", "symmetric"], default="literal", help="with --source live or archive")
    parser.add_argument("--score-at", choices=["start", "end"], default="end", help="with --source live or archive")
    args = parser.parse_args(argv)
    spark = session(f"rallylytics-{args.report}")
    if args.source == "stored":
        if (args.crunch_rule, args.score_at) != ("literal", "end"):
            parser.error("--crunch-rule and --score-at were settled when the input was stored")
        facts = spark.read.parquet(args.input)
    else:
        build = live.build_live_facts if args.source == "live" else archive.build_archive_facts
        facts = build(spark, args.input, args.team, args.crunch_rule, args.score_at)
    crunch = None if args.crunch is None else [args.crunch == "yes"]
    selected = select_facts(facts, args.team, args.opponent, args.rotation, crunch)
    result = REPORTS[args.report](selected, by=() if args.team else ("team",))
    result.write.mode("errorifexists").parquet(args.output)
    return 0


def session(name: str) -> SparkSession:
    return SparkSession.builder.appName(name).getOrCreate()


def main(argv: list[str] | None = None) -> int:
    argv = sys.argv[1:] if argv is None else argv
    if argv[:1] == ["report"]:
        return report_main(argv[1:])
    parser = argparse.ArgumentParser(prog="rallylytics", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, e.g. attack_report, or report (see report --help)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("output", nargs="?", help="new folder for the result")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.tables_dir or not args.output:
        parser.error("give a known job, a tables folder and an output folder")
    spark = session(f"rallylytics-{args.job}")
    if args.job in STORED_BY_JOB:
        jobs[args.job](spark, args.tables_dir, args.output)
    else:
        jobs[args.job](spark, args.tables_dir).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())

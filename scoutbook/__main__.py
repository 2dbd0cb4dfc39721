"""Run one job from the command line.

    python -m scoutbook plans.matches.run_season_team_report /data/football --show 20
    python -m scoutbook plans.sheets.run_player_influence_ranking /data/football --out /data/ranking
    python -m scoutbook plans.models.run_champion_model_rescore /data/careers --set kept=/models/forest

The job is any ``run_*`` function of ``scoutbook.plans`` or
``scoutbook.streaming``, named by its module path. It reads the tables of the
folder and either writes its result as parquet (``--out``) or prints the
first rows (``--show``). The session is the active one, or a local one.
"""

from __future__ import annotations

import argparse
import importlib
from collections.abc import Sequence

from pyspark.sql import SparkSession

_PACKAGES = ("plans", "streaming")


def resolve(name: str):
    """The job function named ``package.module.run_name``."""
    module_path, _, func = name.rpartition(".")
    if not func.startswith("run_") or not module_path.startswith(_PACKAGES):
        raise SystemExit(f"not a job: {name} (expected e.g. plans.matches.run_season_team_report)")
    module = importlib.import_module(f"scoutbook.{module_path}")
    try:
        return getattr(module, func)
    except AttributeError:
        raise SystemExit(f"no job {func} in scoutbook.{module_path}") from None


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m scoutbook", description="Run one scoutbook job.")
    parser.add_argument("job", help="module path and job, e.g. plans.matches.run_season_team_report")
    parser.add_argument("folder", help="folder holding the <table>.parquet inputs")
    parser.add_argument("--out", help="write the result as parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a further argument of the job")
    args = parser.parse_args(argv)
    job = resolve(args.job)
    spark = SparkSession.getActiveSession()
    if spark is None:
        from scoutbook.session import local_session

        spark = local_session()
    result = job(spark, args.folder, **dict(pair.split("=", 1) for pair in args.set))
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()

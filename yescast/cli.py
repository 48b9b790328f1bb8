"""Command-line interface with one subcommand per job, each configured by a TOML file."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from yescast.config import load_config
from yescast.jobs import feature_tables, monitoring, scoring, training
from yescast.runtime import get_session
from yescast.streaming.scoring import watch_uploads

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job and return its exit code: 0 on success, or 1 if no trained model passed the quality gate."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("yescast").setLevel(logging.INFO)
    config = load_config(args.settings, args.config)
    try:
        if args.job is watch_uploads:
            watch_uploads(get_session(), config, args.interval).awaitTermination()
        else:
            args.job(get_session(), config)
    except training.NoModelPassedError as error:
        log.error("%s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="yescast", description="Predict which creators will accept an invitation."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_subcommand(
        name: str, config_class: type, job, help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text)
        subparser.add_argument("config", help="a TOML file with the job's settings")
        subparser.set_defaults(settings=config_class, job=job)
        return subparser

    add_subcommand(
        "build",
        feature_tables.BuildConfig,
        feature_tables.run,
        "run SQL scripts into feature tables",
    )
    add_subcommand(
        "train",
        training.TrainingConfig,
        training.run,
        "search for the best model and publish it",
    )
    add_subcommand(
        "score",
        scoring.ScoringConfig,
        scoring.run,
        "score channel lists and write ranked CSV files",
    )
    add_subcommand(
        "monitor",
        monitoring.MonitoringConfig,
        monitoring.run,
        "judge each classifier on the months it served",
    )
    watch_parser = add_subcommand(
        "watch",
        scoring.ScoringConfig,
        watch_uploads,
        "score uploaded lists as they arrive",
    )
    watch_parser.add_argument(
        "--interval",
        help="keep running and look this often, e.g. '1 minute'; else catch up and stop",
    )
    return parser

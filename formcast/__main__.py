"""Command-line entry point for the batch jobs, from a shell or ``spark-submit``: ``python -m formcast JOB --help``."""

import argparse
from collections.abc import Sequence

from formcast.jobs import advice, archive, forecast, ingest, landing, weekly
from formcast.rules import DEFAULT_DISCOUNT, DEFAULT_HORIZON
from formcast.session import build_session
from formcast.sources.store import compact_tables
from formcast.sources.tables import SchemaMismatchError

_OPTIONS = {
    "files_dir": {
        "required": True,
        "help": "folder of responses saved as one JSON file each",
    },
    "input_dir": {
        "required": True,
        "help": "folder of exported tables and landed payloads",
    },
    "csv_dir": {
        "required": True,
        "help": "folder of the four tables as CSV files with headers",
    },
    "league_id": {"type": int, "help": "the league of files that have no such column"},
    "data_dir": {
        "required": True,
        "help": "folder of the tables that the job works on",
    },
    "model_dir": {"required": True, "help": "folder of the saved model"},
    "request_dir": {"required": True, "help": "folder with the squad_requests table"},
    "forecast_dir": {
        "required": True,
        "help": "folder with the predictions or outside_forecasts table",
    },
    "output_dir": {"required": True, "help": "folder for the job's results"},
    "picks_dir": {
        "help": "folder with manager_picks and calendars, if not the data folder"
    },
    "horizon": {
        "type": int,
        "default": DEFAULT_HORIZON,
        "help": "gameweeks to plan for",
    },
    "discount": {
        "type": float,
        "default": DEFAULT_DISCOUNT,
        "help": "worth of a gameweek against the one before",
    },
    "live_squads": {
        "action": "store_true",
        "help": "recommend transfers to every manager, not fresh squads",
    },
    "point_in_time": {
        "action": "store_true",
        "help": "keep each match out of its own features",
    },
    "stop_early": {
        "action": "store_true",
        "help": "grow trees only while they lower the error on held-out rows",
    },
}

_COMMANDS = {
    "land": (landing.land_files, "files_dir input_dir"),
    "fetch": (ingest.fetch, "input_dir data_dir"),
    "load": (ingest.load_exports, "input_dir data_dir"),
    "load-csv": (ingest.load_csv, "csv_dir data_dir league_id"),
    "refresh": (ingest.refresh, "input_dir data_dir"),
    "compact": (compact_tables, "data_dir"),
    "archive": (archive.archive_records, "input_dir data_dir"),
    "train": (forecast.train, "data_dir model_dir point_in_time stop_early"),
    "predict": (forecast.predict, "data_dir model_dir output_dir"),
    "optimize": (
        advice.optimize,
        "request_dir forecast_dir data_dir output_dir picks_dir",
    ),
    "sheets": (
        advice.request_sheets,
        "request_dir forecast_dir data_dir output_dir picks_dir",
    ),
    "show-teams": (advice.show_teams, "data_dir output_dir picks_dir"),
    "weekly": (
        weekly.weekly_run,
        "input_dir data_dir model_dir output_dir horizon discount live_squads point_in_time stop_early",
    ),
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one job. Exit with a one-line error message if an input is missing or has the wrong schema."""
    parser = argparse.ArgumentParser(prog="formcast")
    subparsers = parser.add_subparsers(dest="job", required=True)
    for name, (job, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        for option in options.split():
            subparser.add_argument("--" + option.replace("_", "-"), **_OPTIONS[option])
    job_args = vars(parser.parse_args(arguments))
    job, _ = _COMMANDS[job_args.pop("job")]
    try:
        job(build_session(), **job_args)
    except (FileNotFoundError, SchemaMismatchError) as error:
        raise SystemExit(str(error)) from error


if __name__ == "__main__":
    main()

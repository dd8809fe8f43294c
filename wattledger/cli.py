"""Command-line interface. Each plan is a subcommand, with its keyword-only parameters as options.

python -m wattledger kpi_range_report --data-dir lake --start 2025-03-01 --end 2025-04-01
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import fields, is_dataclass, replace
from datetime import UTC, datetime
from pathlib import Path
from types import NoneType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame

from wattledger.functions.times import to_instant
from wattledger.plans import (
    agent,
    anomalies,
    emissions,
    fleet,
    forecasts,
    ingest,
    kpi,
    registry,
    series,
    streams,
)
from wattledger.session import build_session

Plan = Callable[..., DataFrame]

PLANS: dict[str, Plan] = {
    name: plan
    for module in (
        ingest,
        agent,
        registry,
        fleet,
        emissions,
        series,
        kpi,
        anomalies,
        forecasts,
        streams,
    )
    for name, plan in vars(module).items()
    if inspect.isfunction(plan)
    and plan.__module__ == module.__name__
    and not name.startswith("_")
}

# Help text for options shared by many plans. Plan-specific options are described in the plan's docstring.
_OPTION_HELP = {
    "output_dir": "where the job keeps its tables; by default a new scratch folder",
    "model_dir": "the folder of the saved models",
    "trigger": "available, replay, or an interval such as '60 seconds'; default: %(default)s",
    "provisional": "whether to take a lake's replayed and backfilled rows, or wait for the server's own",
    "ratings_dir": "the folder of rated_history_job, whose ratings are then read instead of made anew",
    "devices": "the ids of the devices to report on; by default all",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one plan, then show or save its result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("wattledger").setLevel(logging.INFO)
    plan = PLANS[args.plan]
    result_df = plan(
        build_session(args.master), args.data_dir, **build_plan_kwargs(plan, args)
    )
    if args.result_dir:
        result_df.write.save(args.result_dir, args.result_format)
    elif args.show:
        result_df.show(args.show)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wattledger", description="Fleet power analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="plan", required=True, metavar="PLAN")
    for name, plan in PLANS.items():
        description = inspect.getdoc(plan)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--data-dir", required=True, help="the folder of the input tables"
        )
        subparser.add_argument(
            "--master", help="such as local[8]; by default what spark-submit says"
        )
        subparser.add_argument(
            "--result-dir", help="a new folder in which to save the result"
        )
        subparser.add_argument(
            "--result-format", choices=["parquet", "json"], default="parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print of an unsaved result"
        )
        for parameter in _get_keyword_parameters(plan):
            if is_dataclass(parameter.default):
                for field in fields(parameter.default):
                    _add_option(subparser, field.name, field.type, field.default)
            else:
                _add_option(
                    subparser, parameter.name, parameter.annotation, parameter.default
                )
    return parser


def build_plan_kwargs(plan: Plan, args: argparse.Namespace) -> dict[str, Any]:
    """Build a plan's keyword arguments, reconstructing config dataclasses from their flattened options."""
    options, kwargs = vars(args), {}
    for parameter in _get_keyword_parameters(plan):
        if is_dataclass(parameter.default):
            overrides = {
                field.name: options[field.name] for field in fields(parameter.default)
            }
            kwargs[parameter.name] = replace(parameter.default, **overrides)
        else:
            kwargs[parameter.name] = options[parameter.name]
    return kwargs


def _get_keyword_parameters(plan: Plan) -> Iterator[inspect.Parameter]:
    parameters = inspect.signature(plan).parameters.values()
    return (
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    )


def _add_option(
    subparser: argparse.ArgumentParser, name: str, annotation: Any, default: Any
) -> None:
    """Add the command-line option for a plan parameter.

    Secret keys and timestamps never default to the example fleet's values. Keys are read from a
    file so they do not appear in process listings.
    """
    flag = f"--{name.replace('_', '-')}"
    help_text = _OPTION_HELP.get(name, f"default: {default}")
    if name == "key":
        subparser.add_argument(
            "--key-file", dest=name, type=_read_key, required=True, metavar="FILE"
        )
    elif name == "now":
        subparser.add_argument(
            flag, type=to_instant, default=datetime.now(UTC), help="default: the clock"
        )
    elif datetime in get_args(annotation):
        subparser.add_argument(
            flag,
            type=to_instant,
            required=NoneType not in get_args(annotation),
            metavar="TIME",
        )
    elif annotation is bool:
        subparser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default, help=help_text
        )
    elif get_origin(annotation) is Sequence:
        subparser.add_argument(flag, nargs="+", default=default, help=help_text)
    else:
        subparser.add_argument(
            flag,
            type=annotation if annotation in (int, float) else str,
            default=default,
            help=help_text,
        )


def _read_key(path: str) -> str:
    try:
        return Path(path).read_text(encoding="utf-8").rstrip("\r\n")
    except OSError as exc:
        raise argparse.ArgumentTypeError(
            f"cannot read {path}: {exc.strerror}"
        ) from None

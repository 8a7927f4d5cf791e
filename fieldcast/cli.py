"""Command-line interface: ``python -m fieldcast <job> ...`` runs a job and prints its report."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, is_dataclass, replace
from typing import Any

from fieldcast.plans import advice, end_to_end, ingest, panel, training
from fieldcast.plans.jobs import JobResult
from fieldcast.session import session_builder

JOBS: Sequence[Callable[..., JobResult]] = (
    ingest.write_grid_requests,
    ingest.write_request_list,
    ingest.rebuild_daily_panel,
    ingest.load_daily_csv,
    panel.clean_daily_panel,
    panel.export_panel_csv,
    panel.build_features,
    panel.label_days,
    training.train_and_recommend,
    training.fit_regressions,
    training.calibrate_models,
    training.score_with_saved_models,
    training.advise_out_of_sample,
    advice.tune_thresholds,
    advice.retune_advice,
    advice.analyze_recommendations,
    end_to_end.files_to_advice,
)


def _get_job_parameters(job: Callable[..., JobResult]) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the leading SparkSession."""
    return list(inspect.signature(job).parameters.values())[1:]


def _add_option(parser: argparse.ArgumentParser, name: str, default: Any) -> None:
    if isinstance(default, bool):
        kwargs = {"action": "store_true"}
    elif isinstance(default, tuple):
        kwargs = {
            "nargs": "+",
            "type": type(default[0]) if default else str,
            "metavar": "VALUE",
        }
    else:
        kwargs = {"type": str if default is None else type(default), "metavar": "VALUE"}
    flag = "--" + name.replace("_", "-")
    parser.add_argument(flag, default=default, help="default: %(default)s", **kwargs)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job.

    Required parameters, such as paths, become positional arguments. Optional parameters and
    settings fields become options.
    """
    parser = argparse.ArgumentParser(
        prog="fieldcast", description="Run one fieldcast job."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        command = job.__name__.replace("_", "-")
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            command, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        for parameter in _get_job_parameters(job):
            name, default = parameter.name, parameter.default
            if default is inspect.Parameter.empty:
                subparser.add_argument(name)
            elif is_dataclass(default):
                for field in fields(default):
                    _add_option(
                        subparser, f"{name}.{field.name}", getattr(default, field.name)
                    )
            else:
                _add_option(subparser, name, default)
    return parser


def _resolve_argument(parameter: inspect.Parameter, options: dict[str, Any]) -> Any:
    if not is_dataclass(parameter.default):
        return options[parameter.name]
    names = [field.name for field in fields(parameter.default)]
    return replace(
        parameter.default, **{n: options[f"{parameter.name}.{n}"] for n in names}
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the selected job and print its report as JSON."""
    options = vars(build_parser().parse_args(argv))
    job = options["job"]
    arguments = [
        _resolve_argument(parameter, options) for parameter in _get_job_parameters(job)
    ]
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("fieldcast").setLevel(logging.INFO)
    spark = session_builder(f"fieldcast {job.__name__}").getOrCreate()
    print(json.dumps(job(spark, *arguments).report, default=str))

"""Command-line interface with one subcommand per job and options derived from the job's signature."""

import argparse
import inspect
import types
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from moodatlas.jobs import (
    analysis,
    completion,
    diagnostics,
    fitting,
    running_moments,
    scoring,
)
from moodatlas.plans import (
    charts,
    comparisons,
    distributions,
    draws,
    geography,
    intake,
    living_conditions,
    mood,
    posteriors,
)
from moodatlas.session import build_session
from moodatlas.streaming import chains, posts, scores

JOBS = (
    scoring.score_posts,
    scoring.happiest_states,
    scoring.geocode_by_outline,
    analysis.analysis_report,
    analysis.rank_states,
    analysis.map_states,
    analysis.correlate_factors,
    analysis.compare_states,
    analysis.estimate_means,
    analysis.estimate_robust_means,
    analysis.estimate_national_mean,
    completion.complete_factors,
    fitting.fit_states,
    fitting.check_models,
    diagnostics.diagnose_chains,
    diagnostics.summarise_draws,
    running_moments.merge_load,
    posts.score_feed,
    posts.hourly_sentiment,
    posts.current_posts,
    scores.live_ranking,
    chains.monitor_chains,
)
PLAN_MODULES = (
    intake,
    geography,
    mood,
    distributions,
    charts,
    comparisons,
    living_conditions,
    posteriors,
    draws,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job or analysis selected by ``argv`` and print the first rows of its result."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    num_rows = options.pop("show")
    save_path = options.pop("save", None)
    settings = dict(setting.split("=", 1) for setting in options.pop("conf"))
    result = command(
        SparkSession.getActiveSession() or build_session(settings=settings), **options
    )
    if save_path:
        result.write.parquet(save_path)
        result = result.sparkSession.read.schema(result.schema).parquet(save_path)
    tables = {command.__name__: result} if isinstance(result, DataFrame) else result
    for name, df in tables.items() if num_rows else ():
        print(name)
        df.show(num_rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "moodatlas", description="Regional sentiment analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        _add_command(subparsers, job)
    analysis_parser = subparsers.add_parser(
        "analyse", help="Run a ready-made analysis of a data folder."
    )
    analysis_subparsers = analysis_parser.add_subparsers(
        required=True, metavar="ANALYSIS"
    )
    for module in PLAN_MODULES:
        for name, plan in inspect.getmembers(module, inspect.isfunction):
            if plan.__module__ == module.__name__ and not name.startswith("_"):
                _add_command(analysis_subparsers, plan).add_argument(
                    "--save", help="a new folder for the result"
                )
    return parser


def _add_command(subparsers, func: Callable) -> argparse.ArgumentParser:
    description = inspect.getdoc(func)
    parser = subparsers.add_parser(
        func.__name__.replace("_", "-"),
        help=description.splitlines()[0].replace("%", "%%"),
        description=description,
    )
    parser.set_defaults(command=func)
    for parameter in list(inspect.signature(func).parameters.values())[1:]:
        arg_options = _argparse_options(parameter.annotation)
        if arg_options is None:
            continue
        if parameter.default is inspect.Parameter.empty:
            arg_options["required"] = True
        else:
            arg_options.update(default=parameter.default, help="default: %(default)s")
        parser.add_argument("--" + parameter.name.replace("_", "-"), **arg_options)
    parser.add_argument(
        "--show", type=int, default=60, help="rows to print per table; default: 60"
    )
    parser.add_argument(
        "--conf", action="append", default=[], help="a Spark setting, as KEY=VALUE"
    )
    return parser


def _argparse_options(annotation: object) -> dict | None:
    """Return ``add_argument`` options for a type annotation, or None if the type has no CLI form."""
    if isinstance(annotation, types.UnionType):
        annotation = typing.get_args(annotation)[0]
    origin = typing.get_origin(annotation)
    type_args = typing.get_args(annotation)
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if origin in (tuple, Sequence):
        return {
            "type": type_args[0],
            "nargs": len(type_args) if origin is tuple else "+",
        }
    return None if origin else {"type": annotation}

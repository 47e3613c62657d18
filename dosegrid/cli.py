"""Command-line interface with one subcommand per batch or streaming job, plus `query` for predefined queries."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import SparkSession

from dosegrid.jobs import (
    charts,
    cleaning,
    curation,
    deliveries,
    exploration,
    features,
    file_reports,
    gaps,
    ingest,
    merging,
    modelling,
    screening,
)
from dosegrid.queries.catalog import all_queries
from dosegrid.session import build_session
from dosegrid.sources.outputs import new_run
from dosegrid.streaming import encoding, refits, summaries
from dosegrid.streaming.runner import LiveTable

COMMANDS: dict[str, Callable[..., Any]] = {
    "check-headers": ingest.check_headers,
    "load-csv-files": ingest.load_csv_files,
    "load-archives": ingest.load_archives,
    "load-workbooks": ingest.load_workbooks,
    "load-code-sheets": ingest.load_code_sheets,
    "load-deliveries": deliveries.load_deliveries,
    "profile-deliveries": file_reports.profile_deliveries,
    "explore": exploration.explore,
    "screen-biomarkers": screening.screen_biomarkers,
    "box-plots": charts.box_plots,
    "heat-map": charts.median_heat_map,
    "correlate-gaps": gaps.correlate_gaps,
    "clean-and-encode": cleaning.clean_and_encode,
    "merge-and-encode": merging.merge_and_encode,
    "keep-complete-rows": curation.keep_complete_rows,
    "rank-by-sensitivity": curation.rank_by_sensitivity,
    "merge-responses": curation.merge_responses,
    "build-wide-table": curation.build_wide_table,
    "upsert-refits": curation.upsert_refits,
    "split": features.split_table,
    "prepare-features": features.prepare_features,
    "prepare-inferred": features.prepare_inferred,
    "pool-rare-categories": features.pool_rare_categories,
    "encode-by-target": features.encode_by_target,
    "transform-files": features.transform_files,
    "encode-refits": features.encode_refits,
    "train": modelling.train_response_model,
    "select-model": modelling.select_model,
    "complete-matrix": modelling.complete_matrix,
    "rank-untested-drugs": modelling.rank_untested_drugs,
    "separate-effects": modelling.separate_effects,
    "cluster-cell-lines": modelling.cluster_cell_lines,
    "stream-clean-and-encode": encoding.clean_and_encode,
    "stream-missing-rates": summaries.missing_rates,
    "stream-group-moments": summaries.group_moments,
    "stream-effect-sizes": summaries.effect_sizes,
    "stream-daily-refits": refits.daily_refits,
    "stream-latest-refits": refits.latest_refits,
}


class _StoreMapping(argparse.Action):
    """Argparse action that parses KEY=VALUE arguments into a dictionary."""

    def __call__(
        self,
        parser: argparse.ArgumentParser,
        options: Any,
        pairs: Any,
        name: str | None = None,
    ) -> None:
        if any("=" not in pair for pair in pairs):
            parser.error(f"{name} takes pairs of the form {self.metavar}")
        setattr(options, self.dest, dict(pair.split("=", 1) for pair in pairs))


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show the first rows of its result."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("dosegrid").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        local_cores=options["local_cores"]
    )

    func = options["function"]
    result = func(
        spark,
        **{
            parameter.name: _resolve_argument(parameter, options)
            for parameter in _get_cli_parameters(func)
        },
    )
    if isinstance(result, LiveTable):
        result = result.finish()
    if options.get("save_to"):
        with new_run(spark, options["save_to"]) as run:
            result = run.write(func.__name__, result)
    result.show(options["show"], truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="dosegrid", description="Explore and prepare a drug screen on Spark."
    )
    parser.add_argument(
        "--local-cores",
        type=int,
        help="run on this machine instead of the submitted cluster",
    )
    parser.add_argument(
        "--show", type=int, default=20, help="how many result rows to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        _add_command(subparsers, name, job)
    query_parser = subparsers.add_parser(
        "query", help="Answer a ready-made question about a data folder."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in all_queries().items():
        _add_command(query_subparsers, name, query).add_argument(
            "--save-to", help="also write the result to this location"
        )
    return parser


def _get_cli_parameters(func: Callable[..., Any]) -> list[inspect.Parameter]:
    return [
        parameter
        for parameter in inspect.signature(func).parameters.values()
        if parameter.name != "spark"
    ]


def _add_command(
    subparsers: Any, name: str, func: Callable[..., Any]
) -> argparse.ArgumentParser:
    """Register `func` as a subcommand with one option per parameter, or one per field for dataclass parameters."""
    description = inspect.getdoc(func)
    command_parser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    command_parser.set_defaults(function=func)
    for parameter in _get_cli_parameters(func):
        is_dataclass_param = dataclasses.is_dataclass(parameter.default)
        defaults = (
            dataclasses.asdict(parameter.default)
            if is_dataclass_param
            else {parameter.name: parameter.default}
        )
        for option, default in defaults.items():
            command_parser.add_argument(
                "--" + option.replace("_", "-"), **_get_option_kwargs(option, default)
            )
    return command_parser


def _get_option_kwargs(name: str, default: Any) -> dict[str, Any]:
    if default is inspect.Parameter.empty or name == "output":
        return {"required": True, "metavar": "LOCATION"}
    if isinstance(default, bool):
        return {"default": default, "action": argparse.BooleanOptionalAction}
    if isinstance(default, tuple):
        default_text = " ".join(map(str, default))
        return {
            "default": default,
            "nargs": "*",
            "type": type(default[0]),
            "help": f"default: {default_text}",
        }
    if isinstance(default, dict):
        return {
            "default": default,
            "nargs": "*",
            "metavar": "COLUMN=HEADER",
            "action": _StoreMapping,
        }
    if default is None:
        return {}
    return {"default": default, "type": type(default), "help": f"default: {default}"}


def _resolve_argument(parameter: inspect.Parameter, options: dict[str, Any]) -> Any:
    if dataclasses.is_dataclass(parameter.default):
        return dataclasses.replace(
            parameter.default,
            **{name: options[name] for name in vars(parameter.default)},
        )
    return options[parameter.name]

"""Command-line interface: ``python -m linkrank <command> ...``.

Each command's arguments are derived from its job's signature. Parameters without a default are
positional, and DataFrame parameters take the path of a Parquet table.
"""

import argparse
import inspect
import sys
import typing
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from linkrank.jobs import comparison, exports, from_files, models, refresh, resumable
from linkrank.queries.catalog import run_query
from linkrank.session import start_session
from linkrank.streaming import changes, links
from linkrank.streaming.base import StreamJob

COMMANDS: dict[str, Callable] = {
    "compare-methods": comparison.compare_methods,
    "compare-rankings": comparison.compare_rankings,
    "monte-carlo-error": comparison.monte_carlo_error,
    "power-rank": from_files.power_rank,
    "static-rank": from_files.static_rank,
    "monte-carlo-rank": from_files.monte_carlo_rank,
    "labeled-rank": from_files.labeled_rank,
    "audit-files": from_files.audit_files,
    "load-edges": from_files.load_edges,
    "load-labeled-graph": from_files.load_labeled_graph,
    "update-dictionary": from_files.update_dictionary,
    "resumable-rank": resumable.resumable_rank,
    "resumable-walks": resumable.resumable_walks,
    "merge-link-changes": refresh.merge_link_changes,
    "refresh-ranks": refresh.refresh_ranks,
    "refresh-settled-ranks": refresh.refresh_settled_ranks,
    "refresh-walks": refresh.refresh_walks,
    "store-graph": exports.store_graph,
    "store-transitions": exports.store_transitions,
    "store-dense-graph": exports.store_dense_graph,
    "store-core": exports.store_core,
    "store-bow-tie": exports.store_bow_tie,
    "store-shards": exports.store_shards,
    "collapse-series": exports.collapse_series,
    "store-host-ranks": exports.store_host_ranks,
    "store-paths": exports.store_paths,
    "store-embeddings": exports.store_embeddings,
    "sweep-damping": exports.sweep_damping,
    "backfill-history": exports.backfill_history,
    "track-growth": exports.track_growth,
    "train-spam": models.train_spam,
    "train-topics": models.train_topics,
    "train-traffic": models.train_traffic,
    "score-spam": models.score_spam,
    "score-traffic": models.score_traffic,
    "stream-edges": links.EdgeIngest,
    "stream-degrees": links.DegreeTracker,
    "stream-ranks": links.RankPublisher,
    "stream-link-states": changes.LinkStateTracker,
    "stream-host-activity": changes.HostActivity,
    "stream-bursts": changes.BurstDetector,
    "query": run_query,
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="linkrank", description="Link analysis on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job).replace("``", "'")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.annotation is not SparkSession:
                _add_argument(subparser, parameter)
        if inspect.isclass(job):
            subparser.add_argument(
                "--interval", help="keep running and poll this often, e.g. '1 minute'"
            )
    return parser


def _add_argument(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    arg_type, options = parameter.annotation, {}
    if type(None) in typing.get_args(arg_type):
        arg_type = typing.get_args(arg_type)[0]
    if typing.get_origin(arg_type) is Sequence:
        arg_type = typing.get_args(arg_type)[0]
        options = {"nargs": "+"}
    if arg_type is bool:
        options["action"] = "store_true"
    else:
        options["type"] = {DataFrame: str, date: date.fromisoformat}.get(
            arg_type, arg_type
        )
    help_text = "path of a Parquet table" if arg_type is DataFrame else None
    if parameter.default is parameter.empty:
        subparser.add_argument(parameter.name, help=help_text, **options)
    else:
        flag = f"--{parameter.name.replace('_', '-')}"
        subparser.add_argument(
            flag,
            default=parameter.default,
            help=help_text or "default: %(default)s",
            **options,
        )


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and show the first rows of its result."""
    arguments = vars(build_parser().parse_args(argv))
    spark = SparkSession.getActiveSession() or start_session(
        f"linkrank {arguments['command']}"
    )
    try:
        _run(spark, COMMANDS[arguments["command"]], arguments).show(truncate=60)
    except (ValueError, FileExistsError, FileNotFoundError, AnalysisException) as error:
        print(f"linkrank: {error}", file=sys.stderr)
        return 1
    return 0


def _run(spark: SparkSession, job: Callable, arguments: dict) -> DataFrame:
    job_kwargs = {}
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.annotation is SparkSession:
            job_kwargs[name] = spark
        elif (
            parameter.annotation in (DataFrame, DataFrame | None)
            and arguments[name] is not None
        ):
            job_kwargs[name] = spark.read.parquet(arguments[name])
        else:
            job_kwargs[name] = arguments[name]
    result = job(**job_kwargs)
    return (
        result.run(arguments["interval"]).read()
        if isinstance(result, StreamJob)
        else result
    )

"""Command-line interface: one subcommand per batch job, and one for the built-in queries."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tastemesh.jobs import comparison, prediction, similarity, validation
from tastemesh.queries.catalog import discover_queries
from tastemesh.session import build_session
from tastemesh.sources.lines import MalformedLineError
from tastemesh.sources.tables import publish_table

# Maps each command to its job and the prediction methods whose reports it prints.
JOBS = {
    "similar-items": (similarity.similar_items_job, ()),
    "check-similar-items": (similarity.similar_items_check_job, ()),
    "model-based": (prediction.model_based_cf_job, ("model_based",)),
    "user-based": (prediction.user_based_cf_job, ("user_based",)),
    "item-based": (prediction.item_based_cf_job, ("item_based", "item_based_lsh")),
    "compare": (comparison.compare_methods_job, ()),
    "validate": (validation.validate_files_job, ()),
}

JOB_ARGUMENTS = {
    "ratings": {"help": "CSV files of user,item,rating with a header"},
    "requests": {"help": "CSV files of user,item with a header"},
    "expected_pairs": {"help": "CSV files of item,item without a header"},
    "output": {"help": "folder whose result subfolders are written or replaced"},
    "threshold": {
        "type": float,
        "help": "lowest Jaccard similarity (default: %(default)s)",
    },
    "iterations": {
        "type": int,
        "help": "of the factor model (default: 12, or 20 for large jobs)",
    },
    "strict": {"action": "store_true", "help": "stop at the first malformed line"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build the parser. Required job parameters become positional arguments, the rest options."""
    parser = argparse.ArgumentParser(prog="tastemesh")
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (job, _) in JOBS.items():
        job_parser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(job),
            description=_get_docstring_summary(job),
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            options = JOB_ARGUMENTS[parameter.name]
            if parameter.default is parameter.empty:
                job_parser.add_argument(parameter.name, **options)
            else:
                flag = f"--{parameter.name.replace('_', '-')}"
                job_parser.add_argument(flag, default=parameter.default, **options)

    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query on a folder of tables."
    )
    query_parser.add_argument(
        "name", choices=discover_queries(), metavar="name", help="see list-queries"
    )
    query_parser.add_argument(
        "data_dir", help="folder with ratings.parquet and the other tables"
    )
    query_parser.add_argument(
        "output", help="folder for the result and for what else the query stores"
    )
    subparsers.add_parser("list-queries", help="Say what each ready-made query does.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, print the first rows of its result, and return the exit code."""
    args = vars(build_parser().parse_args(argv))
    command = args.pop("command")
    if command == "list-queries":
        for name, query in discover_queries().items():
            print(f"{name}: {_get_docstring_summary(query)}")
        return 0

    spark = build_session(f"tastemesh {command}")
    try:
        if command == "query":
            result = _run_query(spark, **args)
        else:
            result = _run_job(spark, command, args)
    except MalformedLineError as error:
        print(f"malformed input: {error}", file=sys.stderr)
        return 1
    result.show(truncate=False)
    return 0


def _run_job(spark: SparkSession, command: str, job_args: dict) -> DataFrame:
    job, methods = JOBS[command]
    result = job(spark, **job_args)
    return (
        prediction.read_reports(spark, job_args["output"], methods)
        if methods
        else result
    )


def _run_query(spark: SparkSession, name: str, data_dir: str, output: str) -> DataFrame:
    query = discover_queries()[name]
    kwargs = (
        {"output": output} if "output" in inspect.signature(query).parameters else {}
    )
    return publish_table(query(spark, data_dir, **kwargs), f"{output}/result")


def _get_docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]

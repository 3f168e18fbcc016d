"""Command-line interface: ``python -m shelfrank <command>``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfrank.jobs.event_log import find_new_events
from shelfrank.jobs.ingestion import FileIngestor, accepted_events
from shelfrank.jobs.profiling import profile_files
from shelfrank.jobs.promotion import ModelRegistry
from shelfrank.jobs.refresh import IncrementalTables
from shelfrank.jobs.screening import screen_log
from shelfrank.jobs.serving import serve
from shelfrank.jobs.sheets import export_sheets
from shelfrank.jobs.training import train
from shelfrank.operators.cleaning import cast_events
from shelfrank.operators.drift import population_stability
from shelfrank.plans.listing import all_queries
from shelfrank.session import get_spark_session
from shelfrank.sources import schemas
from shelfrank.sources.event_files import read_event_lines, read_event_text
from shelfrank.workspace import materialize, write_table


def _profile(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return profile_files(spark, args.csv_path).orderBy("measure", "item")


def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    ingestor = FileIngestor(spark, args.intake_dir)
    ingestor.load(read_event_lines(spark, args.csv_path))
    return ingestor.report().orderBy("file_name", "outcome")


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    batch = accepted_events(read_event_lines(spark, args.csv_path))
    return IncrementalTables(spark, args.tables_dir).take_delivery(batch).orderBy("day")


def _train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return train(spark, args.csv_path, args.model_dir, tune=args.tune).report


def _screen(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return screen_log(_read_log(spark, args.log_path), args.output_dir).accounts.filter(
        "verdict != 'ordinary'"
    )


def _drift(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    log = _read_log(spark, args.log_path)
    batch = accepted_events(read_event_lines(spark, args.csv_path))
    return population_stability(log, find_new_events(materialize(batch), log))


def _retrain(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    holdout_events = cast_events(read_event_text(spark, args.csv_path))
    comparison = _get_registry(spark, args).retrain(
        _read_log(spark, args.log_path), holdout_events
    )
    return comparison.groupBy("rank", "reg_param", "alpha", "promoted").sum(
        "old_hits", "new_hits"
    )


def _export(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    requests = spark.read.schema(schemas.REQUESTS).parquet(args.requests_path)
    return export_sheets(
        _get_registry(spark, args).recommender(), requests, args.output_dir
    )


def _serve(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    requests = spark.read.schema(schemas.REQUESTS).parquet(args.requests_path)
    return serve(
        spark, _get_registry(spark, args).in_service(), requests, args.output_path
    )


def _recommend(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    request = spark.createDataFrame(
        [(1, None, args.user, args.product)], schemas.REQUESTS
    )
    return (
        _get_registry(spark, args)
        .recommender()
        .answer(request)
        .drop("request_id")
        .orderBy("rank")
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    result = all_queries()[args.name](spark, args.data_dir)
    return write_table(result, args.output) if args.output else result


def _read_log(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.schema(schemas.EVENTS).parquet(path).select(*schemas.EVENT_COLUMNS)
    )


def _get_registry(spark: SparkSession, args: argparse.Namespace) -> ModelRegistry:
    """Open the registry. It lives under ``model_dir`` so commands given that path pick up promoted models."""
    return ModelRegistry(spark, f"{args.model_dir}/successors", args.model_dir)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfrank", description="Clickstream analytics and product ranking."
    )
    parser.add_argument(
        "--rows", type=int, default=50, help="how many result rows to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler, help_text: str, *arguments: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument)
        return subparser

    add_command(
        "profile", _profile, "report on CSV event files before any cleaning", "csv_path"
    )
    add_command(
        "ingest",
        _ingest,
        "load new CSV files into an event table and a quarantine",
        "csv_path",
        "intake_dir",
    )
    add_command(
        "refresh",
        _refresh,
        "merge CSV files into an event log and update its features",
        "csv_path",
        "tables_dir",
    )
    train_parser = add_command(
        "train",
        _train,
        "train on CSV files and store what serving needs",
        "csv_path",
        "model_dir",
    )
    train_parser.add_argument(
        "--tune",
        action="store_true",
        help="choose the model's settings by cross-validation",
    )
    add_command(
        "screen",
        _screen,
        "set aside the events of crawlers and bulk buyers",
        "log_path",
        "output_dir",
    )
    add_command(
        "drift",
        _drift,
        "measure how far CSV files have moved from a Parquet log",
        "log_path",
        "csv_path",
    )
    retrain_help = "tune a model on a Parquet log, and serve it if it predicts later CSV files better"
    add_command("retrain", _retrain, retrain_help, "log_path", "csv_path", "model_dir")
    add_command(
        "export",
        _export,
        "write the requests' lists as CSV sheets",
        "model_dir",
        "requests_path",
        "output_dir",
    )
    add_command(
        "serve",
        _serve,
        "answer a Parquet table of requests",
        "model_dir",
        "requests_path",
        "output_path",
    )
    recommend_parser = add_command(
        "recommend",
        _recommend,
        "print the list for a user, a product or both",
        "model_dir",
    )
    recommend_parser.add_argument("--user", type=int)
    recommend_parser.add_argument("--product", type=int)
    query_parser = add_command(
        "query", _query, "run a ready-made query on a data folder"
    )
    query_parser.add_argument("name", choices=sorted(all_queries()), metavar="name")
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--output", help="also write the result as a new Parquet table"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.run is _recommend and args.user is None and args.product is None:
        parser.error("recommend needs --user, --product or both")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("shelfrank").setLevel(logging.INFO)
    args.run(get_spark_session(), args).show(args.rows, truncate=80)

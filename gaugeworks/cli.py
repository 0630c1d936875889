"""Command-line interface with one subcommand per job."""

import argparse
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.functions import integrands
from gaugeworks.jobs import (
    compaction,
    ingest,
    integration,
    metrics,
    monitoring,
    ratings,
    sensors,
    timings,
    training,
)
from gaugeworks.operators import timings as timing_operators
from gaugeworks.operators.cohorts import PIVOT, STUDIED_QUARTER
from gaugeworks.plans.catalog import named_queries
from gaugeworks.session import build_session
from gaugeworks.sources.raw_files import (
    read_payload_files,
    read_run_logs,
    read_timing_files,
)
from gaugeworks.sources.topics import FileTopic, KafkaTopic
from gaugeworks.streaming import runner

_TIMING_VIEWS = {
    "series": timing_operators.call_series,
    "speedup": timing_operators.speedups,
    "amdahl": timing_operators.amdahl_fits,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one job, then print its result or, with `--output`, write it as Parquet."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    result_df = arguments.run(spark or build_session(arguments.master), arguments)
    if result_df is None:
        return
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show(arguments.rows, truncate=False)


def _run_ratings_test(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Compare high and low ratings in a CSV dump with Welch's t-test."""
    return ratings.run_hypothesis_test(
        spark,
        arguments.csv,
        arguments.year,
        tuple(arguments.months),
        arguments.zone,
        arguments.pivot,
    )


def _run_ratings_load(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Load a CSV dump into a typed table and count its valid and malformed rows."""
    return (
        ratings.load_ratings(spark, arguments.csv, arguments.table)
        .groupBy("malformed")
        .count()
    )


def _run_ingest(spark: SparkSession, arguments: Namespace) -> None:
    """Append payload files to the history and publish their readings."""
    store = _get_sensor_storage(arguments)
    payloads_df = read_payload_files(spark, arguments.payloads)
    ingest.ingest_payloads(
        payloads_df,
        store.history_path,
        store.topic,
        store.rejects_path,
        arguments.batch_name,
    )


def _run_train(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Train, evaluate and save the alert model."""
    store = sensors.SensorStorage.under(arguments.store)
    history_path = arguments.history or store.history_path
    training.train_alert_model(
        spark,
        history_path,
        store.service.model_path,
        store.report_path,
        store.skipped_path,
    )
    return training.read_training_report(spark, store.report_path)


def _score(spark: SparkSession, arguments: Namespace) -> None:
    """Score topic messages with the saved model, resuming where the last run stopped."""
    store = _get_sensor_storage(arguments)
    query = store.service.subscribe(
        spark, store.topic, arguments.max_messages, arguments.interval
    )
    if arguments.seconds is None:
        query.awaitTermination()
    else:
        runner.run_for(query, arguments.seconds)


def _run_report(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """List and summarise the scoring service's batch metrics."""
    return metrics.report_inference(
        spark, sensors.SensorStorage.under(arguments.store).service.metrics_path
    )


def _run_sensor_pipeline(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Run the sensor pipeline end to end: ingest, train, score and report."""
    payloads_df = read_payload_files(spark, arguments.payloads)
    return sensors.run_sensor_workflow(
        payloads_df, _get_sensor_storage(arguments), arguments.max_messages
    )


def _run_monitor(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Show weekly scoring metrics, and write reports on runs and the sensors with the most alerts."""
    return monitoring.monitor_service(
        spark, sensors.SensorStorage.under(arguments.store).service, arguments.reports
    )


def _run_compact(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Compact new history files into a typed table partitioned by date, and count the files loaded so far."""
    compaction.compact_history(spark, arguments.history, arguments.table)
    return (
        compaction.read_loaded_files(spark, arguments.table)
        .groupBy("malformed")
        .count()
    )


def _run_integrate(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Integrate from a to b over n intervals with the trapezoid rule."""
    integrand = getattr(integrands, arguments.function)
    if arguments.slices is None:
        return integration.integrate_range(
            spark, arguments.a, arguments.b, arguments.n, integrand
        )
    request_df = integration.create_single_request(
        spark, arguments.a, arguments.b, arguments.n, arguments.slices
    )
    return (
        integration.integrate_request_slices(request_df, integrand)
        .drop("request_id")
        .orderBy("slice_no")
    )


def _run_best_runs(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Read a directory of run logs and write the best time for each configuration as CSV."""
    return timings.write_timing_table(
        read_run_logs(spark, arguments.logs), arguments.csv
    )


def _run_timings(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Compare code versions using their timing files."""
    timings_df = timing_operators.parse_timing_files(
        read_timing_files(spark, dict(arguments.version))
    )
    return _TIMING_VIEWS[arguments.view](timings_df)


def _run_query(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Run a named query on a directory of Parquet tables."""
    return named_queries()[arguments.name](spark, arguments.data_dir)


def _get_sensor_storage(arguments: Namespace) -> sensors.SensorStorage:
    if arguments.kafka_servers:
        topic = KafkaTopic(arguments.kafka_servers, arguments.kafka_topic)
    else:
        topic = FileTopic(f"{arguments.store}/topic", arguments.segment_messages)
    return sensors.SensorStorage.under(arguments.store, topic)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="gaugeworks", description=main.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser, **kwargs
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            parents=[*parents, _build_common_parser()],
            **kwargs,
        )
        subparser.set_defaults(run=handler)
        return subparser

    _add_ratings_commands(add_command)
    _add_sensor_commands(add_command)
    _add_integration_commands(add_command)

    query_help = "\n".join(
        f"  {name:<30}{query.__doc__}" for name, query in named_queries().items()
    )
    subparser = add_command(
        "query",
        _run_query,
        epilog=f"queries:\n{query_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparser.add_argument("name", choices=named_queries(), metavar="name")
    subparser.add_argument(
        "data_dir", help="folder of <table>.parquet files or folders"
    )
    return parser


def _build_common_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument("--master", help="Spark master, unless spark-submit names one")
    parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="rows of the result to print"
    )
    return parser


def _add_ratings_commands(add_command: Callable[..., ArgumentParser]) -> None:
    subparser = add_command("ratings-test", _run_ratings_test)
    subparser.add_argument("csv")
    subparser.add_argument("--year", type=int, default=STUDIED_QUARTER.year)
    months = (STUDIED_QUARTER.first_month, STUDIED_QUARTER.last_month)
    subparser.add_argument(
        "--months", type=int, nargs=2, default=months, metavar=("FIRST", "LAST")
    )
    subparser.add_argument(
        "--zone", default=STUDIED_QUARTER.zone, help="time zone that bounds the months"
    )
    subparser.add_argument(
        "--pivot", type=float, default=PIVOT, help="rating that separates the cohorts"
    )

    subparser = add_command("ratings-load", _run_ratings_load)
    subparser.add_argument("csv")
    subparser.add_argument("table")


def _add_sensor_commands(add_command: Callable[..., ArgumentParser]) -> None:
    store_parser = ArgumentParser(add_help=False)
    store_parser.add_argument(
        "store", help="folder for history, model, predictions, metrics and progress"
    )
    payloads_parser = ArgumentParser(add_help=False)
    payloads_parser.add_argument(
        "payloads", help="file or folder with one JSON payload per file"
    )
    topic_parser = ArgumentParser(add_help=False)
    topic_parser.add_argument(
        "--kafka-servers",
        help="use this broker instead of a topic of files in the store",
    )
    topic_parser.add_argument("--kafka-topic", default="sensor-readings")
    topic_parser.add_argument(
        "--segment-messages",
        type=int,
        default=FileTopic.segment_messages,
        help="per topic file",
    )
    limit_parser = ArgumentParser(add_help=False)
    limit_parser.add_argument(
        "--max-messages", type=int, help="most messages per micro-batch"
    )

    subparser = add_command(
        "ingest", _run_ingest, store_parser, payloads_parser, topic_parser
    )
    subparser.add_argument(
        "--batch-name",
        help="name the batch, so that it can be retried without duplicates",
    )
    subparser = add_command("train", _run_train, store_parser)
    subparser.add_argument(
        "--history", help="read this history folder instead of the store's"
    )
    subparser = add_command("score", _score, store_parser, topic_parser, limit_parser)
    subparser.add_argument(
        "--interval",
        type=float,
        help="keep running, with a batch every so many seconds",
    )
    subparser.add_argument("--seconds", type=float, help="stop after this long")
    add_command("report", _run_report, store_parser)
    add_command(
        "sensors",
        _run_sensor_pipeline,
        store_parser,
        payloads_parser,
        topic_parser,
        limit_parser,
    )
    subparser = add_command("monitor", _run_monitor, store_parser)
    subparser.add_argument(
        "reports",
        help="new folder for the summary of runs and the most alerted sensors",
    )
    subparser = add_command("compact", _run_compact)
    subparser.add_argument("history", help="folder of JSON-array files")
    subparser.add_argument("table")


def _add_integration_commands(add_command: Callable[..., ArgumentParser]) -> None:
    subparser = add_command("integrate", _run_integrate)
    subparser.add_argument("a", type=float)
    subparser.add_argument("b", type=float)
    subparser.add_argument("n", type=int)
    subparser.add_argument(
        "--function", choices=["standard", "steeper"], default="standard"
    )
    subparser.add_argument(
        "--slices", type=int, help="show the areas of this many contiguous slices"
    )

    subparser = add_command("best-runs", _run_best_runs)
    subparser.add_argument(
        "logs", help="folder laid out as experiment_id=/code_version=/workers=/run_no="
    )
    subparser.add_argument("csv")

    subparser = add_command("timings", _run_timings)
    subparser.add_argument("view", choices=_TIMING_VIEWS)
    subparser.add_argument(
        "--version", nargs=2, action="append", required=True, metavar=("NAME", "CSV")
    )

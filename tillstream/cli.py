"""Run the order analytics jobs, on one machine or through spark-submit on a cluster."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.operators import loading, lookups, publishing, versions
from tillstream.operators.lookups import (
    DAY_ORDERS,
    DAY_SALES,
    PRODUCT_VOLUME,
    REGION_HOUR_SALES,
)
from tillstream.operators.totals import compute_daily_product_totals
from tillstream.plans.registry import JOBS
from tillstream.sources import kafka, text
from tillstream.sources.scratch import write_table
from tillstream.sources.tables import read_table, stream_table
from tillstream.streaming.job import EARLIEST, LATEST, StreamJob, get_job_class_name
from tillstream.streaming.registry import STREAMS
from tillstream.streaming.service import LiveService, OrderService

# Static tables that some streams read in addition to their source, keyed by parameter name.
_SIDE_TABLES = {"writes": "stored_totals", "catalog": "product_catalog"}

# Streams whose output tables can serve each lookup, in addition to the full order service.
_TABLES_BY_SERVICE = {
    DAY_SALES: ("daily_totals",),
    DAY_ORDERS: ("daily_totals",),
    REGION_HOUR_SALES: ("region_hour_totals",),
    PRODUCT_VOLUME: (
        "product_volumes",
        "on_time_volumes",
        "leaderboard",
        "surge_alerts",
    ),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command. The master and all resource settings come from the Spark config."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillstream").setLevel(logging.INFO)
    if options.command == "list":
        _print_jobs()
    else:
        name = (
            options.name
            or f"tillstream {options.command} {getattr(options, 'job', '')}".strip()
        )
        options.action(
            spark or SparkSession.builder.appName(name).getOrCreate(), options
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillstream", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the jobs and streams.")

    def add_command(name: str, action: Callable) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.add_argument(
            "--name", help="name of this run in Spark's logs and metrics"
        )
        subparser.set_defaults(action=action)
        return subparser

    run = add_command("run", _run)
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument("--input", required=True, help="folder of the input tables")
    run.add_argument(
        "--output", required=True, help="folder for the job's tables and its result"
    )
    run.add_argument(
        "--as-of", type=_instant, help="restore point or cutoff, in ISO 8601"
    )

    stream = add_command("stream", _stream)
    stream.add_argument("job", choices=STREAMS, metavar="STREAM")
    stream.add_argument(
        "--send", type=_sender, metavar="SERVERS", help="publish to Kafka"
    )
    _add_stream_options(stream)

    serve = add_command("serve", _serve)
    serve.add_argument(
        "--requests", required=True, help="folder that holds lookup_requests"
    )
    _add_stream_options(serve)

    ask = add_command("ask", _ask)
    ask.add_argument("service", choices=lookups.MEASURES)
    ask.add_argument("keys", nargs="+", metavar="KEY")
    ask.add_argument(
        "--store", required=True, help="output folder of the stream to ask"
    )
    ask.add_argument(
        "--as-of", type=_instant, help="time of a volume request; now by default"
    )

    history = add_command("history", _history)
    history.add_argument("service", choices=(DAY_SALES, REGION_HOUR_SALES))
    history.add_argument("key", metavar="KEY")
    history.add_argument(
        "--store", required=True, help="output folder of the stream to ask"
    )
    history.add_argument("--versions", type=int, default=versions.MAX_VERSIONS)

    load = add_command("load", _load)
    load.add_argument(
        "--text", required=True, metavar="FOLDER", help="folder of order text files"
    )
    load.add_argument("--output", required=True, help="new folder for the tables")

    publish = add_command("publish", _publish)
    publish.add_argument("--input", required=True, help="folder of the input tables")
    publish.add_argument("--output", required=True, help="folder of the outbox")
    publish.add_argument("--kafka", metavar="SERVERS", required=True)
    publish.add_argument("--topic", default=kafka.DEFAULT_TOPIC)
    publish.add_argument(
        "--table", choices=("checkouts", "order_messages"), default="checkouts"
    )

    for subparser in (run, stream, publish):
        subparser.add_argument(
            "--partitions", type=int, help="route to so many by key suffix"
        )
    return parser


def _add_stream_options(parser: argparse.ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--input", help="folder of the input tables")
    source.add_argument("--kafka", metavar="SERVERS", help="read the orders from Kafka")
    source.add_argument(
        "--text", metavar="FOLDER", help="read the orders from text files"
    )
    parser.add_argument("--topic", default=kafka.DEFAULT_TOPIC)
    parser.add_argument(
        "--output", required=True, help="folder for the checkpoint and the tables"
    )
    parser.add_argument("--start-at", choices=(LATEST, EARLIEST), default=LATEST)
    parser.add_argument("--zone", help="time zone of day and hour keys; UTC by default")
    trigger = parser.add_mutually_exclusive_group()
    trigger.add_argument(
        "--every", default="20 seconds", help="interval between batches"
    )
    trigger.add_argument(
        "--catch-up",
        dest="every",
        action="store_const",
        const=None,
        help="stop when the input is drained",
    )


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a job to completion and write its result as Parquet."""
    job = JOBS[options.job]
    kwargs = _get_job_kwargs(job, options, "as_of", "partitions")
    if _accepts_parameter(job, "output_dir"):
        kwargs["output_dir"] = options.output
    if _accepts_parameter(job, "name"):
        kwargs["name"] = options.name
    _write_result(job(spark, options.input, **kwargs), options.output)


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Start a streaming job, or resume it from its checkpoint."""
    job_class = STREAMS[options.job]
    kwargs = _get_job_kwargs(job_class, options, "zone", "send", "partitions")
    source_df = _read_source(spark, job_class, options)
    for parameter, table in _SIDE_TABLES.items():
        if _accepts_parameter(job_class, parameter):
            kwargs[parameter] = read_table(spark, options.input, table)
    if _accepts_parameter(job_class, "topic"):
        kwargs["topic"] = options.topic
    job = job_class(spark, options.output, **kwargs)
    job.start(
        source_df, options.every, options.start_at, options.name
    ).awaitTermination()


def _serve(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the order service, and reply once to every request that arrives while it runs."""
    service = LiveService(
        spark, options.output, **_get_job_kwargs(LiveService, options, "zone")
    )
    requests = stream_table(spark, options.requests, "lookup_requests")
    combined_df = service.together(_read_source(spark, LiveService, options), requests)
    service.start(
        combined_df, options.every, options.start_at, options.name
    ).awaitTermination()


def _ask(spark: SparkSession, options: argparse.Namespace) -> None:
    """Look up keys in the tables of a streaming job, which may be running."""
    request = spark.range(1).select(
        F.col("id").alias("request_id"),
        F.lit(options.service).alias("service"),
        F.lit(" ".join(options.keys)).alias("args"),
        F.lit(options.as_of or datetime.now(UTC)).alias("requested_at"),
    )
    results = _open_stores(spark, options).look_up(request)
    # Safe to collect: there is at most one row for each key on the command line.
    _print_rows(
        results.orderBy("key_pos").select(
            "request_key", lookups.MEASURES[options.service]
        )
    )


def _history(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the batch ID, value and previous value for each version of a total, newest first."""
    stores = _open_stores(spark, options)
    table = (
        stores.days.totals if options.service == DAY_SALES else stores.regions.totals
    )
    key_col = table.keys[0]
    changes = table.read().filter(F.col(key_col) == options.key)
    writes = versions.changelog_to_writes(changes, options.service, key_col, "sales")
    history = versions.get_totals_history(writes, options.versions)
    _print_rows(
        history.orderBy("version_no").select("batch_id", "amount", "previous_amount")
    )


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load order text files into a typed table, and aggregate them by day and product."""
    orders = loading.load_lines(text.read_lines(spark, options.text), options.output)
    _write_result(compute_daily_product_totals(orders), options.output)


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write new checkouts or messages to the outbox, and relay unsent messages to Kafka."""
    df = read_table(spark, options.input, options.table)
    if options.table == "checkouts":
        outbox = publishing.Outbox(
            spark, options.output, options.topic, options.partitions
        )
        outbox.publish(df, read_table(spark, options.input, "product_catalog"))
    elif options.partitions is None:
        raise SystemExit(
            "order_messages are routed by key suffix, which needs --partitions"
        )
    else:
        outbox = publishing.RoutedOutbox(
            spark, options.output, options.partitions, options.topic
        )
        outbox.publish(df)
    outbox.relay(_sender(options.kafka))


def _read_source(
    spark: SparkSession, job_class: type[StreamJob], options: argparse.Namespace
) -> DataFrame:
    if options.input:
        return stream_table(spark, options.input, job_class.source)
    if job_class.source != "order_messages":
        raise SystemExit(f"{options.job} reads {job_class.source}, not the order topic")
    if options.text:
        return text.read_order_stream(spark, options.text)
    return kafka.read_order_stream(
        spark, options.kafka, options.topic, options.start_at
    )


def _sender(servers: str) -> Callable[[DataFrame], None]:
    return lambda messages: kafka.publish_keyed(messages, servers)


def _open_stores(spark: SparkSession, options: argparse.Namespace) -> OrderService:
    """Open the tables in ``--store``. Exit on the wrong folder, as lookups would return zeros."""
    jobs = [
        STREAMS[name].__name__
        for name in (*_TABLES_BY_SERVICE[options.service], "service")
    ]
    if get_job_class_name(spark, options.store) not in (*jobs, LiveService.__name__):
        raise SystemExit(f"no {jobs[0]} stream has run in {options.store}")
    return OrderService(spark, options.store)


def _write_result(result: DataFrame, output_dir: str) -> None:
    path = f"{output_dir}/results/{datetime.now(UTC):%Y%m%dT%H%M%S.%fZ}"
    write_table(result, path).show(truncate=40)
    print(path)


def _print_rows(small_df: DataFrame) -> None:
    for row in small_df.collect():
        print(*("null" if value is None else value for value in row), sep="\t")


def _print_jobs() -> None:
    for heading, entries in (("run", JOBS), ("stream", STREAMS)):
        print(f"{heading}:")
        for name, entry in entries.items():
            print(
                f"  {name:32}{inspect.getdoc(entry).splitlines()[0].replace('``', '')}"
            )


def _accepts_parameter(job: Callable, parameter: str) -> bool:
    return parameter in inspect.signature(job).parameters


def _get_job_kwargs(
    job: Callable, options: argparse.Namespace, *parameters: str
) -> dict:
    """Return the supplied options as keyword arguments. Exit if the job does not accept one."""
    kwargs = {
        name: value
        for name in parameters
        if (value := getattr(options, name)) is not None
    }
    for name in kwargs:
        if not _accepts_parameter(job, name):
            raise SystemExit(f"{options.job} takes no --{name.replace('_', '-')}")
    return kwargs


def _instant(iso_text: str) -> datetime:
    timestamp = datetime.fromisoformat(iso_text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)

"""Command-line interface: ``python -m feedweir`` or ``spark-submit feedweir/__main__.py``.

Kafka and JDBC connections come from the Spark config, so passwords need not be passed as arguments.
"""

import argparse
import inspect
import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from feedweir.catalog import JOBS
from feedweir.jobs.backfill import backfill
from feedweir.jobs.checked_loads import load_checked
from feedweir.jobs.publish import publish_csv, publish_responses
from feedweir.jobs.purge import mark_requested, purge
from feedweir.jobs.redrive import redrive
from feedweir.jobs.retention import retire_weather
from feedweir.plans import feeds, tables
from feedweir.plans.feeds import ALL_FEEDS, ALL_FILES, MESSAGE_ID, Feed
from feedweir.sinks.jdbc import JDBC_SETTINGS, JdbcStore
from feedweir.sinks.parquet import ParquetStore
from feedweir.sinks.store import Store
from feedweir.sources import landed
from feedweir.sources.topics import KAFKA_SETTINGS, KafkaTopic, Topic
from feedweir.streaming import live_retail, live_weather
from feedweir.streaming.await_parents import start_sales_awaiting_parents
from feedweir.streaming.checked import start_checked_weather
from feedweir.streaming.checked_retail import start_checked_parent, start_checked_table
from feedweir.streaming.evolution import start_evolving_ingest
from feedweir.streaming.ingest import start_ingest
from feedweir.streaming.runner import LiveTable, StreamSettings, await_all

_FEEDS = {feed.name: feed for feed in ALL_FEEDS}
_FILES = {file_feed.name: file_feed for file_feed in ALL_FILES}
_SINGLE_TOPIC_TABLES = {
    "checked_customers": (
        feeds.CUSTOMERS,
        partial(start_checked_parent, tables.CUSTOMERS),
    ),
    "checked_products": (
        feeds.PRODUCTS,
        partial(start_checked_parent, tables.PRODUCTS),
    ),
    "checked_weather": (feeds.WEATHER, start_checked_weather),
    "current_customers": (feeds.CUSTOMERS, live_retail.start_customer_upsert),
    "distinct_sales": (feeds.SALES, live_retail.start_distinct_sales),
    "daily_revenue": (feeds.SALES, live_retail.start_daily_revenue),
    "hourly_weather": (feeds.WEATHER, live_weather.start_hourly_weather),
    "latest_conditions": (feeds.WEATHER, live_weather.start_latest_conditions),
    "pollution_episodes": (feeds.WEATHER, live_weather.start_pollution_episodes),
    "weather_lateness": (feeds.WEATHER, live_weather.start_weather_lateness),
}
_LIVE_TABLES = (
    *_SINGLE_TOPIC_TABLES,
    "below_cost_alerts",
    "checked_sales",
    "sales_awaiting_parents",
)
# The other tables update rows or are not one row per message, which only the Parquet store supports.
_JDBC_COMPATIBLE_TABLES = {"checked_weather", "below_cost_alerts"}
_SCHEMAS = {"retail": tables.RETAIL_TABLES, "weather": tables.WEATHER_TABLES}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("feedweir").setLevel(logging.INFO)
    args.command(args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="feedweir")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, command, *parents) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    topic_opts = argparse.ArgumentParser(add_help=False)
    topic_opts.add_argument(
        "--data-dir", help="use the topics in this folder instead of the broker's"
    )
    stream_opts = argparse.ArgumentParser(add_help=False)
    stream_opts.add_argument(
        "--checkpoints", required=True, help="shared folder for the checkpoints"
    )
    stream_opts.add_argument(
        "--once", action="store_true", help="stop after catching up"
    )
    stream_opts.add_argument(
        "--interval", default="0 seconds", help="least time between batches"
    )
    parquet_opts = argparse.ArgumentParser(add_help=False)
    parquet_opts.add_argument(
        "--tables", required=True, help="folder of the Parquet tables"
    )

    store_opts = argparse.ArgumentParser(add_help=False)
    store_opts.add_argument(
        "--tables", help="use Parquet tables in this folder instead of the database"
    )

    ingest_parser = add_command("ingest", _ingest, topic_opts, stream_opts, store_opts)
    ingest_parser.add_argument(
        "--feeds", nargs="+", choices=_FEEDS, default=list(_FEEDS)
    )
    ingest_parser.add_argument(
        "--evolve", action="store_true", help="add columns for undeclared values"
    )

    live_parser = add_command("live", _live, topic_opts, stream_opts, store_opts)
    live_parser.add_argument(
        "names", nargs="+", choices=_LIVE_TABLES, metavar="table", help="%(choices)s"
    )

    publish_parser = add_command("publish", _publish, topic_opts)
    publish_parser.add_argument("feed", choices=[*_FILES, feeds.WEATHER.name])
    publish_parser.add_argument(
        "paths", nargs="+", help="header CSV, or for weather Parquet of responses"
    )
    publish_parser.add_argument(
        "--infer", action="store_true", help="infer the declared columns' types too"
    )

    add_command("load", _load, topic_opts, store_opts)
    add_command("redrive", _redrive, topic_opts, parquet_opts)
    add_command("retire", _retire, parquet_opts).add_argument(
        "before", help="first local time to keep"
    )

    backfill_parser = add_command("backfill", _backfill, topic_opts, store_opts)
    backfill_parser.add_argument("feed", choices=_FEEDS)
    backfill_parser.add_argument("since", help="time of the first message, in UTC")
    backfill_parser.add_argument("until", help="time after the last message, in UTC")

    purge_parser = add_command("purge", _purge, store_opts)
    purge_parser.add_argument("schema", choices=_SCHEMAS)
    purge_parser.add_argument(
        "requests", help="Parquet with target_table and target_key"
    )

    add_command("compact", _compact, parquet_opts).add_argument(
        "names", nargs="+", metavar="table"
    )

    run_parser = add_command("run", _run)
    run_parser.add_argument(
        "job", choices=JOBS, metavar="job", help="see the list command"
    )
    run_parser.add_argument("--data-dir", required=True, help="folder of landed inputs")
    run_parser.add_argument(
        "--output-dir", help="folder for the tables that the job writes, if any"
    )
    run_parser.add_argument(
        "--result", help="write the result to this new folder instead of showing it"
    )

    add_command("list", _list_jobs)
    return parser


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.appName("feedweir").getOrCreate()


def _create_topic(spark: SparkSession, args: argparse.Namespace, feed: Feed) -> Topic:
    if args.data_dir:
        return landed.topic(args.data_dir, feed)
    if not KafkaTopic.is_configured(spark):
        raise SystemExit(f"Give --data-dir or set {KAFKA_SETTINGS}bootstrap.servers")
    return KafkaTopic.from_session(spark, feed.topic)


def _create_store(spark: SparkSession, args: argparse.Namespace) -> Store:
    if args.tables:
        return ParquetStore(spark, args.tables)
    if not spark.conf.get(f"{JDBC_SETTINGS}url", None):
        raise SystemExit(f"Give --tables or set {JDBC_SETTINGS}url")
    return JdbcStore.from_session(spark)


def _build_stream_settings(args: argparse.Namespace) -> StreamSettings:
    return StreamSettings(
        args.checkpoints, follow=not args.once, interval=args.interval
    )


def _ingest(args: argparse.Namespace) -> None:
    """Stream feeds into their tables concurrently."""
    if args.evolve and not args.tables:
        raise SystemExit("--evolve needs --tables")
    spark = _get_spark_session()
    store = _create_store(spark, args)

    def start_query(feed: Feed) -> StreamingQuery:
        job = (
            start_evolving_ingest
            if args.evolve and feed != feeds.ARCHIVE
            else start_ingest
        )
        return job(
            feed, _create_topic(spark, args, feed), store, _build_stream_settings(args)
        )

    await_all(start_query(_FEEDS[name]) for name in args.feeds)


def _live(args: argparse.Namespace) -> None:
    """Run streaming queries that maintain validated, upserted or aggregated tables."""
    if not args.tables and not _JDBC_COMPATIBLE_TABLES.issuperset(args.names):
        raise SystemExit(
            f"Only {' and '.join(sorted(_JDBC_COMPATIBLE_TABLES))} run without --tables"
        )
    spark = _get_spark_session()
    store = _create_store(spark, args)
    get_topic = partial(_create_topic, spark, args)
    settings = _build_stream_settings(args)

    def start_live_table(name: str) -> LiveTable:
        if name == "sales_awaiting_parents":
            return start_sales_awaiting_parents(get_topic, store, settings)
        if name == "checked_sales":
            return start_checked_table(tables.SALES, get_topic, store, settings)
        if name == "below_cost_alerts":
            sales_topic = get_topic(feeds.SALES)
            products_topic = get_topic(feeds.PRODUCTS)
            return live_retail.start_below_cost_alerts(
                sales_topic, store, settings, products_topic
            )
        feed, job = _SINGLE_TOPIC_TABLES[name]
        return job(get_topic(feed), store, settings)

    await_all(start_live_table(name).query for name in args.names)


def _publish(args: argparse.Namespace) -> None:
    """Publish CSV rows or valid weather API responses to a topic."""
    spark = _get_spark_session()
    if file_feed := _FILES.get(args.feed):
        publish_csv(
            spark,
            args.paths,
            file_feed,
            _create_topic(spark, args, file_feed.feed),
            args.infer,
        )
    else:
        publish_responses(
            spark.read.parquet(*args.paths), _create_topic(spark, args, feeds.WEATHER)
        )


def _load(args: argparse.Namespace) -> None:
    """Load the retail tables, enforcing all constraints and quarantining invalid messages."""
    spark = _get_spark_session()
    load_checked(
        lambda feed: _create_topic(spark, args, feed).read(spark),
        tables.SALES,
        _create_store(spark, args),
    )


def _redrive(args: argparse.Namespace) -> None:
    """Reload customers and products, then reprocess sales rejected for a missing parent."""
    spark = _get_spark_session()
    store = ParquetStore(spark, args.tables)
    for parent in tables.SALES.parents:
        load_checked(
            lambda feed: _create_topic(spark, args, feed).read(spark), parent, store
        )
    print(f"{redrive(store, tables.SALES)} verdicts changed")


def _retire(args: argparse.Namespace) -> None:
    """Roll up old weather data into the daily history and print the directories to delete."""
    store = ParquetStore(_get_spark_session(), args.tables)
    retire_weather(store, args.before)
    _print_superseded(store, [table.name for table in tables.WEATHER_TABLES])


def _backfill(args: argparse.Namespace) -> None:
    """Replay a time range of a topic, inserting only the rows missing from its tables."""
    spark = _get_spark_session()
    feed = _FEEDS[args.feed]
    since, until = (lit(ts).cast("timestamp_ntz") for ts in (args.since, args.until))
    in_time_range = (col("msg_ts") >= since) & (col("msg_ts") < until)
    backfill(
        _create_topic(spark, args, feed).read(spark).filter(in_time_range),
        feed,
        _create_store(spark, args),
    )


def _purge(args: argparse.Namespace) -> None:
    """Cascade-delete the requested rows and print the directories to delete."""
    store = _create_store(_get_spark_session(), args)
    schema = _SCHEMAS[args.schema]
    purge(
        store,
        schema,
        mark_requested(store, schema, store.spark.read.parquet(args.requests)),
    )
    if args.tables:
        _print_superseded(store, [table.name for table in schema])


def _compact(args: argparse.Namespace) -> None:
    """Compact small files in ingested tables and print the directories to delete."""
    store = ParquetStore(_get_spark_session(), args.tables)
    for name in args.names:
        store.compact(name, *MESSAGE_ID)
    _print_superseded(store, args.names)


def _print_superseded(store: ParquetStore, table_names: Sequence[str]) -> None:
    for name in table_names:
        for directory in store.superseded(name):
            print(directory)


def _run(args: argparse.Namespace) -> None:
    """Run one job or report on a directory of landed inputs."""
    job = JOBS[args.job]
    writes_tables = "output_dir" in inspect.signature(job).parameters
    result_df = job(
        _get_spark_session(),
        args.data_dir,
        **({"output_dir": args.output_dir} if writes_tables else {}),
    )
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show()


def _list_jobs(_: argparse.Namespace) -> None:
    """List the jobs and reports."""
    for name, job in JOBS.items():
        print(f"{name:32}{job.__doc__.splitlines()[0]}")

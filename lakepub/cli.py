"""Command-line interface for scheduled jobs. Commands exit with 0 on success and 1 on error."""

from __future__ import annotations

import importlib
import json
import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from lakepub.errors import InvalidJobError, JobError
from lakepub.fetch.calls import fetch_json
from lakepub.fetch.downloads import fetch_files
from lakepub.fetch.records import fetch_latest_documents
from lakepub.fetch.replies import DEFAULT_TIMEOUT_SECONDS, NetworkReplies
from lakepub.plans.prepare import run_prepare
from lakepub.plans.user_query import publish_query
from lakepub.scratch import materialization_scope
from lakepub.serving.adopted import POINTER_COLUMNS, ExternalPointerStore
from lakepub.serving.loading import (
    KeyLayout,
    overwrite_table,
    truncate_and_append,
    upsert_table,
)
from lakepub.serving.publishing import (
    PublishJob,
    commit_and_publish,
    create_alias,
    publish,
    publish_all,
    roll_back,
)
from lakepub.serving.stores import (
    CatalogStore,
    FolderStore,
    ServingStore,
    create_wide_column_store,
)
from lakepub.sources.cache import read_cohort, refresh_cache
from lakepub.storage.commits import QUEUE_ROOT
from lakepub.storage.expiry import plan_expiry, plan_version_expiry
from lakepub.storage.listing import list_objects
from lakepub.storage.pages import DirectoryPageFetcher, resume_inventory
from lakepub.storage.paths import HadoopPath
from lakepub.storage.queue import SnapshotQueue
from lakepub.streaming import lake as streams
from lakepub.streaming.files import run_until_caught_up, read_file_stream, start_stream

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, Namespace], None]
NewCommand = Callable[..., ArgumentParser]

_LOAD_MODES = {
    "truncate": truncate_and_append,
    "overwrite": overwrite_table,
    "upsert": upsert_table,
}
_STREAMS = {
    "cleanse": streams.CleanseToCache,
    "drop-redeliveries": streams.DeduplicateRecords,
    "entity-state": streams.EntityState,
    "hourly-activity": streams.HourlyActivity,
    "latest-per-item": streams.LatestPerItem,
    "features": streams.FeatureRefresh,
}

_LAKE_HELP = "the Parquet lake"
_QUEUE_HELP = "the folder of snapshots"
_ALIAS_HELP = "the name that readers use"
_LISTING_HELP = "a Parquet table from the list command"
_OUTPUT_HELP = "a new Parquet folder for the result"


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status. The cluster is chosen by ``spark-submit``."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("lakepub").setLevel(logging.INFO)
    try:
        spark = SparkSession.builder.appName(f"lakepub {args.command}").getOrCreate()
        with materialization_scope(spark):
            args.run(spark, args)
    except JobError as error:
        log.error("%s failed: %s", args.command, error)
        return 1
    except Exception:
        log.exception("%s failed", args.command)
        return 1
    return 0


def _refresh_cache(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the cache of cleansed lake data."""
    refresh_cache(spark, args.input, args.cache)


def _prepare(spark: SparkSession, args: Namespace) -> None:
    """Compute features from the lake and commit them to a snapshot queue."""
    run_prepare(
        spark,
        args.job_name,
        args.input,
        args.queue,
        args.run_time or datetime.now(timezone.utc),
        cache_path=args.cache,
        landed_before=args.landed_before,
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a table as files land in the lake."""
    job = _STREAMS[args.job](spark, args.table, buckets=args.buckets)
    writer = job.writer(
        read_file_stream(spark, args.input, job.reads, args.files_per_batch)
    )
    if args.follow:
        start_stream(spark, writer, args.progress).awaitTermination()
    else:
        run_until_caught_up(spark, writer, args.progress)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query and write the result as Parquet."""
    package, _, name = args.name.partition(".")
    try:
        query = getattr(importlib.import_module(f"lakepub.{package}.queries"), name)
    except (ModuleNotFoundError, AttributeError) as error:
        raise InvalidJobError(f"cannot load the query {args.name}: {error}") from error
    query(spark, args.data_dir).write.parquet(args.output)


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Load a queue's latest snapshot into an alias's standby table and promote it to live."""
    job = _create_publication(spark, args, _create_key_layout(args))
    if args.create:
        create_alias(job.store, job.alias, job.queue.read().schema)
    log.info("%s: %s", job.alias, publish(job, force=args.force).outcome)


def _publish_query(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL query over the cohort and other tables, then commit and publish the result."""
    inputs = {name: spark.read.parquet(path) for name, path in args.table}
    if args.input:
        inputs["cohort"] = read_cohort(spark, args.input, args.cache)
    query = args.sql or HadoopPath(spark, args.sql_file).read_text()
    publish_query(
        args.job_name,
        inputs,
        query,
        _create_publication(spark, args, _create_key_layout(args)),
    )


def _publish_fetched(spark: SparkSession, args: Namespace) -> None:
    """Fetch each item's JSON document with retries, then commit and publish the results."""
    job = _create_publication(spark, args, KeyLayout(["item_key"]))
    requests = spark.read.parquet(args.requests)
    if "destination" in requests.columns:
        requests = requests.filter("destination IS NULL OR destination = ''")
    commit_and_publish(
        fetch_latest_documents(
            requests, _create_http_client(args), args.replies, args.wait
        ),
        job,
    )


def _publish_all(spark: SparkSession, args: Namespace) -> None:
    """Publish multiple aliases concurrently, each with its own queue and key columns."""
    store = _create_serving_store(spark, args)
    alias_configs = json.loads(HadoopPath(spark, args.aliases).read_text())
    jobs = [
        PublishJob(
            SnapshotQueue(spark, config.pop("queue")), store, alias, KeyLayout(**config)
        )
        for alias, config in alias_configs.items()
    ]
    for result in publish_all(jobs):
        log.info("%s: %s", result.pointer.table_alias, result.outcome)


def _load(spark: SparkSession, args: Namespace) -> None:
    """Load a queue's latest snapshot directly into a table, without an alias."""
    snapshot = SnapshotQueue(spark, args.queue).read()
    _LOAD_MODES[args.mode](
        _create_serving_store(spark, args),
        args.table,
        snapshot,
        _create_key_layout(args),
    )


def _rollback(spark: SparkSession, args: Namespace) -> None:
    """Roll back an alias to its standby table."""
    if not roll_back(_create_serving_store(spark, args), args.alias):
        raise InvalidJobError(f"{args.alias} has no complete standby table with rows")


def _list(spark: SparkSession, args: Namespace) -> None:
    """Write a bucket's object listing as a Parquet table."""
    list_objects(spark, args.bucket, args.prefixes).drop("prefix").write.parquet(
        args.output
    )


def _resume_listing(spark: SparkSession, args: Namespace) -> None:
    """Resume an interrupted bucket inventory after the last listed key."""
    page_fetcher = DirectoryPageFetcher(HadoopPath(spark, args.bucket).qualified_uri)
    resume_inventory(
        spark.read.parquet(args.stored), page_fetcher, args.output, args.prefix
    )


def _plan_expiry(spark: SparkSession, args: Namespace) -> None:
    """Write the list of objects that belong to superseded snapshots."""
    plan_expiry(spark.read.parquet(args.listing), args.keep, args.root).write.parquet(
        args.output
    )


def _plan_version_expiry(spark: SparkSession, args: Namespace) -> None:
    """Write the list of objects that belong to superseded versions of caches and folder tables."""
    listing = spark.read.parquet(args.listing)
    plan_version_expiry(listing, args.replaced_before).write.parquet(args.output)


def _fetch(spark: SparkSession, args: Namespace) -> None:
    """Fetch the URLs in a Parquet table as JSON responses or file downloads."""
    requests = spark.read.parquet(args.requests)
    client = _create_http_client(args)
    if args.download_to:
        results = fetch_files(requests, client, args.download_to, args.replies)
    else:
        results = fetch_json(requests, client, args.replies)
    results.write.parquet(args.output)


def _create_http_client(args: Namespace) -> NetworkReplies:
    if args.user is None:
        return NetworkReplies(args.timeout)
    if args.password_variable not in os.environ:
        raise InvalidJobError(
            f"--user needs a password in the variable {args.password_variable}"
        )
    return NetworkReplies(
        args.timeout, auth=(args.user, os.environ[args.password_variable])
    )


def _create_serving_store(spark: SparkSession, args: Namespace) -> ServingStore:
    options = dict(args.option)
    if args.cluster:
        store = create_wide_column_store(
            spark, args.cluster, args.namespace, options=options
        )
    elif args.store:
        store = FolderStore(
            spark, f"{args.store}/{args.namespace}", args.format, options
        )
    else:
        store = CatalogStore(spark, args.namespace, args.format, options)
    if args.pointer_table:
        return ExternalPointerStore(store, args.pointer_table, args.pointer_columns)
    return store


def _create_publication(
    spark: SparkSession, args: Namespace, layout: KeyLayout
) -> PublishJob:
    return PublishJob(
        SnapshotQueue(spark, args.queue),
        _create_serving_store(spark, args),
        args.alias,
        layout,
    )


def _create_key_layout(args: Namespace) -> KeyLayout:
    return KeyLayout(
        args.keys, args.precedence, global_order=not args.sort_within_tasks
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="lakepub", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Command, /, **required_options: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option, help_text in required_options.items():
            subparser.add_argument(
                f"--{option.replace('_', '-')}", required=True, help=help_text
            )
        return subparser

    _add_lake_commands(add_command)
    _add_serving_commands(add_command)
    _add_object_commands(add_command)
    return parser


def _add_lake_commands(add_command: NewCommand) -> None:
    add_command(
        "refresh-cache", _refresh_cache, input=_LAKE_HELP, cache="the cache's folder"
    )

    prepare_cmd = add_command(
        "prepare", _prepare, job_name="for logs", input=_LAKE_HELP, queue=_QUEUE_HELP
    )
    prepare_cmd.add_argument(
        "--cache", help="read this cleansed cache, filling it if it is missing"
    )
    prepare_cmd.add_argument(
        "--run-time", type=datetime.fromisoformat, help="default: now"
    )
    prepare_cmd.add_argument(
        "--landed-before", type=datetime.fromisoformat, help="default: all rows"
    )

    stream_cmd = add_command(
        "stream",
        _stream,
        input=_LAKE_HELP,
        table="the table's folder",
        progress="where this table's progress and state are kept",
    )
    stream_cmd.add_argument("job", choices=_STREAMS)
    stream_cmd.add_argument(
        "--files-per-batch", type=int, help="default: all new files"
    )
    stream_cmd.add_argument(
        "--buckets", type=int, help="of a new keyed table; default: one per task"
    )
    stream_cmd.add_argument(
        "--follow", action="store_true", help="keep waiting for new files"
    )

    query_cmd = add_command(
        "query", _query, data_dir="one <table>.parquet per table", output=_OUTPUT_HELP
    )
    query_cmd.add_argument(
        "name", help="package and query, such as reports.filter_funnel"
    )


def _add_serving_commands(add_command: NewCommand) -> None:
    publish_cmd = add_command("publish", _publish, queue=_QUEUE_HELP, alias=_ALIAS_HELP)
    publish_cmd.add_argument(
        "--create", action="store_true", help="give a new alias two tables"
    )
    publish_cmd.add_argument(
        "--force", action="store_true", help="publish a snapshot again"
    )
    aliases_help = (
        'a JSON file: {"<alias>": {"queue": ..., "keys": [...], "precedence": [...]}}'
    )
    publish_all_cmd = add_command("publish-all", _publish_all, aliases=aliases_help)
    load_cmd = add_command("load", _load, queue=_QUEUE_HELP, table="the table's name")
    load_cmd.add_argument("--mode", choices=_LOAD_MODES, default="truncate")
    rollback_cmd = add_command("rollback", _rollback, alias=_ALIAS_HELP)

    target_options = {"queue": _QUEUE_HELP, "alias": _ALIAS_HELP}
    publish_query_cmd = add_command(
        "publish-query", _publish_query, job_name="for logs", **target_options
    )
    sql_group = publish_query_cmd.add_mutually_exclusive_group(required=True)
    sql_group.add_argument("--sql", help="the query")
    sql_group.add_argument("--sql-file", help="a file that holds the query")
    publish_query_cmd.add_argument(
        "--input", help="a Parquet lake; the query calls its cohort 'cohort'"
    )
    publish_query_cmd.add_argument(
        "--cache", help="read the cohort from this cleansed cache"
    )
    publish_query_cmd.add_argument(
        "--table", nargs=2, action="append", default=[], metavar=("NAME", "PATH")
    )

    requests_help = "a Parquet table with request_id, item_key and url"
    publish_fetched_cmd = add_command(
        "publish-fetched", _publish_fetched, requests=requests_help, **target_options
    )
    publish_fetched_cmd.add_argument(
        "--wait", type=float, default=300, help="seconds before each retry"
    )
    _add_http_options(publish_fetched_cmd)

    for subparser in (publish_cmd, load_cmd, publish_query_cmd):
        subparser.add_argument(
            "--keys", nargs="*", required=True, help="the table's key columns"
        )
        subparser.add_argument(
            "--precedence", nargs="*", default=[], help="greatest wins per key"
        )
        subparser.add_argument(
            "--sort-within-tasks", action="store_true", help="saves a shuffle"
        )
    for subparser in (
        publish_cmd,
        publish_all_cmd,
        load_cmd,
        rollback_cmd,
        publish_query_cmd,
        publish_fetched_cmd,
    ):
        subparser.add_argument(
            "--namespace", required=True, help="by default one of Spark's catalog"
        )
        store_group = subparser.add_mutually_exclusive_group()
        store_group.add_argument(
            "--store", help="keep the namespace as a folder under this path"
        )
        store_group.add_argument(
            "--cluster", help="the namespace is a keyspace of this database cluster"
        )
        subparser.add_argument(
            "--pointer-table", help="use this existing three-column table"
        )
        subparser.add_argument(
            "--pointer-columns",
            nargs=3,
            default=POINTER_COLUMNS,
            metavar=("ALIAS", "LIVE", "STANDBY"),
        )
        subparser.add_argument(
            "--format", default="parquet", help="the tables' file format"
        )
        subparser.add_argument(
            "--option", nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
        )


def _add_object_commands(add_command: NewCommand) -> None:
    list_cmd = add_command(
        "list", _list, bucket="the folder that keys start from", output=_OUTPUT_HELP
    )
    list_cmd.add_argument("--prefixes", nargs="+", default=[""])

    resume_cmd = add_command(
        "resume-listing",
        _resume_listing,
        bucket="the folder that keys start from",
        stored="a Parquet table with each object_key listed so far",
        output=_OUTPUT_HELP,
    )
    resume_cmd.add_argument("--prefix", default="")

    expiry_cmd = add_command(
        "plan-expiry", _plan_expiry, listing=_LISTING_HELP, output=_OUTPUT_HELP
    )
    expiry_cmd.add_argument(
        "--keep", type=int, default=3, help="snapshots kept per queue"
    )
    expiry_cmd.add_argument(
        "--root", default=QUEUE_ROOT, help="the folder of the queues"
    )

    version_expiry_cmd = add_command(
        "plan-version-expiry",
        _plan_version_expiry,
        listing=_LISTING_HELP,
        output=_OUTPUT_HELP,
    )
    version_expiry_cmd.add_argument(
        "--replaced-before", type=datetime.fromisoformat, required=True
    )

    fetch_cmd = add_command(
        "fetch",
        _fetch,
        requests="a Parquet table with url, and for downloads request_id and destination",
        output=_OUTPUT_HELP,
    )
    fetch_cmd.add_argument(
        "--download-to", help="the root of the requests' destinations"
    )
    _add_http_options(fetch_cmd)


def _add_http_options(options: ArgumentParser) -> None:
    replies_help = (
        "where replies are kept; URLs that have one there are not called again"
    )
    options.add_argument("--replies", required=True, help=replies_help)
    options.add_argument(
        "--timeout", type=float, default=DEFAULT_TIMEOUT_SECONDS, help="seconds"
    )
    options.add_argument("--user", help="send this user and a password with every call")
    options.add_argument(
        "--password-variable",
        default="LAKEPUB_HTTP_PASSWORD",
        help="the environment variable that holds the password; default: %(default)s",
    )

"""Command-line interface. Run `python -m hopweave <command>`, or use the same entry point with spark-submit."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from hopweave import domains
from hopweave.commands import build_command_parser, named, summary
from hopweave.domains.audit.load import load_log_folder, load_logs, load_valid_events
from hopweave.domains.calls import call_graph
from hopweave.domains.clinic import oncology_tables
from hopweave.domains.exports.layouts import EXPORT_LAYOUTS
from hopweave.domains.exports.load import load_export
from hopweave.domains.finance.ingest import start_ingest_stream, decode_topic_messages
from hopweave.domains.finance.live_catalog import start_catalog_streams
from hopweave.domains.news.metadata import build_metadata_graph
from hopweave.domains.packages.dependencies import lineage
from hopweave.domains.payments.neighbours import (
    find_neighbourhoods,
    get_users_in_rank_range,
)
from hopweave.domains.payments.rings import find_suspects
from hopweave.domains.threats import feeds, imports, malware_events, subscriptions
from hopweave.domains.tokens.daily_table import load_dates
from hopweave.domains.vulnerabilities.feed import load_cves
from hopweave.session import build_session
from hopweave.sinks.catalog import create_namespace, create_store_views
from hopweave.sinks.store import TableStore
from hopweave.sources.csv_exports import read_export_lines
from hopweave.sources.files import read_csv_folder
from hopweave.streaming.feeds import FILES_PER_BATCH, stream_files, stream_topics

Query = Callable[[SparkSession, str], DataFrame]

# Jobs that read one Parquet table and write or update a store.
TABLE_JOBS = {
    "validate-audit-events": load_valid_events,
    "load-cves": load_cves,
    "import-dictionaries": imports.import_dictionaries,
    "replace-ip-feeds": feeds.replace_ip_sets,
    "extend-domain-feeds": feeds.extend_family_pulses,
    "convert-malware-events": malware_events.convert_events,
    "build-call-graph": call_graph.build_tables,
}


def discover_queries() -> dict[str, Query]:
    """Return the query functions of all domains, keyed by name."""
    packages = [
        module.name for module in pkgutil.iter_modules(domains.__path__) if module.ispkg
    ]
    modules = [
        importlib.import_module(f"{domains.__name__}.{name}.queries")
        for name in packages
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def run_query(
    spark: SparkSession, name: str, data: str, output: str | None = None
) -> None:
    """Run a query over a folder of Parquet tables and write the result to a new folder or show its first rows."""
    queries = discover_queries()
    if name not in queries:
        raise SystemExit(f"unknown query {name}; the command `list` shows all of them")
    _write_or_show(queries[name](spark, data), output)


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=60)


def load_csv(
    spark: SparkSession, source: str, output: str, parquet: bool = False
) -> None:
    """Load CSV exports laid out as <folder>/<table>.csv, or a Parquet table of their lines, into typed tables."""
    lines = spark.read.parquet(source) if parquet else read_export_lines(spark, source)
    load_export(lines, EXPORT_LAYOUTS, TableStore(spark, output))


def convert_csv(spark: SparkSession, source: str, output: str) -> None:
    """Convert each CSV file in a folder to a Parquet table with an inferred schema."""
    TableStore(spark, output).commit(read_csv_folder(spark, source))


def load_audit_logs(
    spark: SparkSession, source: str, output: str, parquet: bool = False
) -> None:
    """Load a folder of JSON audit logs of any size, or a Parquet table of their contents, into tables."""
    store = TableStore(spark, output)
    if parquet:
        load_logs(spark.read.parquet(source), store)
    else:
        load_log_folder(source, store)


def import_pulses(
    spark: SparkSession, source: str, output: str, parquet: bool = False
) -> None:
    """Merge a folder of JSON pulse files, or a Parquet table of downloads, into the pulse tables."""
    store = TableStore(spark, output)
    if parquet:
        imports.import_pulses(spark.read.parquet(source), store)
    else:
        imports.import_pulse_folder(source, store)


def sync_subscriptions(spark: SparkSession, source: str, namespace: str) -> None:
    """Apply the pulses and subscription events downloaded since the last run to catalog tables."""
    subscriptions.sync_subscriptions(spark.read.parquet(source), namespace)


def load_transfers(
    spark: SparkSession, source: str, table: str, start: str, end: str
) -> None:
    """Load the daily token transfer folders for a date range into a catalog table."""
    print("added:", *load_dates(spark, source, table, start, end))


def find_fraud_suspects(
    spark: SparkSession, users: str, transfers: str, output: str
) -> None:
    """Find users in the same fraud ring as a confirmed fraudster."""
    find_suspects(
        spark.read.parquet(users),
        spark.read.parquet(transfers),
        TableStore(spark, output),
    )


def publish_oncology(
    spark: SparkSession,
    source: str,
    output: str,
    namespace: str,
    mode: str = "overwrite",
) -> None:
    """Export the oncology tables and publish them to a catalog in overwrite or append mode."""
    store = TableStore(spark, output)
    oncology_tables.export_tables(spark.read.parquet(source), store)
    create_namespace(spark, namespace)
    if empty_tables := oncology_tables.publish_tables(store, namespace, mode):
        raise SystemExit(
            f"not published because they are empty: {', '.join(empty_tables)}"
        )


def build_article_graph(
    spark: SparkSession, source: str, output: str, checksum: str | None = None
) -> None:
    """Build the metadata graph of a news corpus, first verifying its checksum if one is given."""
    build_metadata_graph(
        spark.read.parquet(source), TableStore(spark, output), checksum
    )


def ingest_feed(
    spark: SparkSession,
    source: str,
    output: str,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> None:
    """Stream a folder of banking messages into typed tables, polling for new files if a trigger interval is set."""
    stream = stream_files(
        spark, source, "feed_offset bigint, payload string", files_per_batch
    )
    start_ingest_stream(stream, TableStore(spark, output), interval).awaitTermination()


def ingest_topics(
    spark: SparkSession,
    servers: str,
    topics: str,
    output: str,
    namespace: str,
    messages_per_batch: int = 10_000_000,
    interval: str | None = None,
) -> None:
    """Stream JSON banking messages from Kafka topics matching a pattern into catalog tables."""
    feed = decode_topic_messages(
        stream_topics(spark, servers, topics, messages_per_batch)
    )
    start_catalog_streams(feed, namespace, output, interval).wait()


def trace_lineage(
    spark: SparkSession,
    source: str,
    artifacts: str,
    direction: str,
    max_hops: int = 6,
    output: str | None = None,
) -> None:
    """List the paths from comma-separated artifacts to their dependencies or to their dependents."""
    registry = spark.read.parquet(source)
    start_packages = registry.where(registry["package_name"].isin(artifacts.split(",")))
    _write_or_show(lineage(registry, start_packages, direction, max_hops), output)


def look_up_users(
    spark: SparkSession,
    users: str,
    transfers: str,
    where: str,
    output: str | None = None,
) -> None:
    """List the payment neighbourhood of users matching a SQL predicate, such as "user_id IN (7, 9)"."""
    _write_or_show(
        find_neighbourhoods(
            spark.read.parquet(users), spark.read.parquet(transfers), where
        ),
        output,
    )


def list_users(
    spark: SparkSession,
    users: str,
    order_by: str,
    first: int = 1,
    last: int = 20,
    descending: bool = False,
) -> None:
    """Sort users by an attribute and show those in the given rank range."""
    page = get_users_in_rank_range(
        spark.read.parquet(users), order_by, first, last, descending
    )
    page.orderBy("place").show(last - first + 1, truncate=60)


def count_rows(spark: SparkSession, output: str) -> None:
    """Show the row count of each of a job's output tables."""
    store = TableStore(spark, output)
    if table_names := store.names():
        store.row_counts().orderBy("table_name").show(len(table_names), truncate=False)


def expose_tables(spark: SparkSession, output: str, namespace: str) -> None:
    """Register a job's output tables as catalog views."""
    create_namespace(spark, namespace)
    create_store_views(TableStore(spark, output), namespace)


def drop_tables(spark: SparkSession, output: str) -> None:
    """Drop all of a job's output tables without deleting their data files."""
    TableStore(spark, output).clear()


COMMANDS = (
    run_query,
    load_csv,
    convert_csv,
    load_audit_logs,
    import_pulses,
    sync_subscriptions,
    load_transfers,
    find_fraud_suspects,
    publish_oncology,
    build_article_graph,
    ingest_feed,
    ingest_topics,
    trace_lineage,
    look_up_users,
    list_users,
    count_rows,
    expose_tables,
    drop_tables,
)


def _make_table_command(
    job: Callable[[DataFrame, TableStore], None],
) -> Callable[..., None]:
    def command(spark: SparkSession, source: str, output: str) -> None:
        job(spark.read.parquet(source), TableStore(spark, output))

    command.__doc__ = job.__doc__
    return command


def list_queries() -> None:
    """List the available queries."""
    for name, query in sorted(discover_queries().items()):
        print(f"{name:34} {summary(query)}")


def main(argv: Sequence[str] | None = None) -> None:
    table_commands = {
        name: _make_table_command(job) for name, job in TABLE_JOBS.items()
    }
    commands = {"list": list_queries} | named(COMMANDS) | table_commands
    parser = build_command_parser(
        "hopweave", "Graph analytics over tables and streams.", commands
    )
    options = vars(parser.parse_args(argv))
    command = options.pop("command")
    if command is list_queries:
        list_queries()
    else:
        command(SparkSession.getActiveSession() or build_session(), **options)

"""Blockchain jobs and reports over `token_transfers`."""

from pyspark.sql import DataFrame, SparkSession

from hopweave.domains.tokens import daily_table, flows
from hopweave.graph.local_copy import copy_graph
from hopweave.plans.staging import scratch_path
from hopweave.sinks.catalog import create_scratch_namespace
from hopweave.sources.files import read_table

# The addresses under investigation.
COLLECTOR = "0xc011ec70c011ec70c011ec70c011ec70c011ec70"
CONTROLLER = "0xc0de0001c0de0001c0de0001c0de0001c0de0001"
STABLE_TOKEN = "0x57ab1e0057ab1e0057ab1e0057ab1e0057ab1e00"


def _read_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "token_transfers")


def token_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load 2026-01-01 into a table, backfill all other dates, and return a daily summary.

    The daily files are registered as partitions in place, without being rewritten. Dates that are already loaded are
    skipped.
    """
    root = scratch_path(spark, "daily_transfers")
    table = f"{create_scratch_namespace(spark, 'tokens')}.transfers"
    daily_table.write_partitioned_by_date(_read_transfers(spark, data_dir), root)
    daily_table.load_dates(spark, root, table, "2026-01-01", "2026-01-01", load_no=1)
    if dates := daily_table.list_available_dates(spark, root):
        daily_table.load_dates(spark, root, table, dates[0], dates[-1], load_no=2)
    return daily_table.daily_summary(spark.table(table))


def token_address_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the address graph into bucketed tables and return each address's degrees from the copy.

    There is no address table, so vertices are derived from the token, sender and receiver columns. Returns one row
    per address.
    """
    graph = flows.build_address_graph(_read_transfers(spark, data_dir))
    return flows.compute_address_degrees(
        copy_graph(graph, create_scratch_namespace(spark, "tokens"))
    )


def token_collection_feeders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find wallets up to three stable token transfers upstream of the collector.

    Returns one row per wallet, with its distance and path count. Parallel transfers count as distinct paths.
    """
    return flows.find_upstream_wallets(
        _read_transfers(spark, data_dir), COLLECTOR, STABLE_TOKEN
    )


def token_outflow_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace stable token outflows from the collector for up to three transfers.

    Returns one row per path, with its transfers and addresses.
    """
    return flows.find_outflow_paths(
        _read_transfers(spark, data_dir), COLLECTOR, STABLE_TOKEN
    )


def token_controller_funding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find wallets that the controller funds through one or two intermediaries.

    Returns one row per wallet, with its two-hop and three-hop path counts across all tokens.
    """
    return flows.find_indirectly_funded_wallets(
        _read_transfers(spark, data_dir), CONTROLLER
    )


def token_co_funders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find other addresses that fund the controller's wallets, using a local copy of the graph.

    An address that funds many of them may have the same owner. Returns one row per address.
    """
    graph = flows.build_address_graph(_read_transfers(spark, data_dir))
    return flows.find_co_funders(
        copy_graph(graph, create_scratch_namespace(spark, "tokens")), CONTROLLER
    )


def token_tainted_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all wallets that the controller's funds could have reached, in any token and over any number of transfers.

    Funds can only leave a wallet in a later block than they arrived in. Returns one row per wallet, with the time from
    which its payments are tainted, its shortest path length and the number of tainted transfers it received.
    """
    return flows.find_tainted_wallets(_read_transfers(spark, data_dir), CONTROLLER)


def token_laundering_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transfers that could have moved the controller's funds to the collector, over any number of hops.

    These transfers cover all time-ordered paths, which are too numerous to enumerate. Returns one row per transfer.
    """
    return flows.find_transfers_between(
        _read_transfers(spark, data_dir), CONTROLLER, COLLECTOR
    )

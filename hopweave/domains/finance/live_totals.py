"""Transfer totals per account, updated incrementally from the feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from hopweave.domains.finance.messages import read_records
from hopweave.functions.times import in_time_range
from hopweave.sinks.store import TableStore
from hopweave.streaming.ingest import Commit, deduplicate_stream, follow

_TOTALS_TABLE = "transfer_totals"
_DIRECTIONS = ("out", "in")

# A transfer affects both its source and destination accounts. An Account record only marks the account as existing.
_AFFECTED_ACCOUNTS_EXPR = """inline(if(label = 'Account',
    array(struct(id AS account_id, 'opened' AS side)),
    array(struct(src AS account_id, 'out' AS side), struct(dst AS account_id, 'in' AS side))))"""


def start_totals_stream(
    feed: DataFrame,
    store: TableStore,
    start: str,
    end: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that maintains per-account totals of the transfers made from `start` until `end`.

    There is no watermark, because redeliveries must be deduplicated however late they arrive; the state is bounded by
    the time range instead. Each micro-batch appends deltas only for the accounts it affects.
    """

    def write_batch(records: DataFrame, commit: Commit) -> None:
        commit(
            append={
                _TOTALS_TABLE: _aggregate_by_account(_compute_account_deltas(records))
            }
        )

    records = read_records(
        feed, ["Account", "AccountTransferAccount"], ["amount", "createTime"]
    )
    filtered = records.where(
        (col("label") == "Account") | in_time_range("createTime", start, end)
    )
    deduplicated = deduplicate_stream(
        filtered, ["label", "id"], ["src", "dst", "amount"]
    )
    return follow(deduplicated, store, _TOTALS_TABLE, write_batch, "update", interval)


def read_current_totals(store: TableStore) -> DataFrame:
    """Return the current totals for every known account. With no amounts, the sum defaults to 0 and the max to -1."""
    columns = ["account_id"]
    for direction in _DIRECTIONS:
        columns += [
            f"{direction}_count",
            f"double(coalesce({direction}_sum, 0)) AS {direction}_sum",
            f"double(coalesce({direction}_max, -1)) AS {direction}_max",
        ]
    return (
        _aggregate_by_account(store[_TOTALS_TABLE]).where("opened").selectExpr(*columns)
    )


def compact_totals(store: TableStore) -> None:
    """Compact the accumulated deltas into one row per account to keep reads cheap. The stream must not be running."""
    store.commit({_TOTALS_TABLE: _aggregate_by_account(store[_TOTALS_TABLE])})


def _compute_account_deltas(records: DataFrame) -> DataFrame:
    columns = ["account_id", "side = 'opened' AS opened"]
    for direction in _DIRECTIONS:
        columns.append(f"bigint(side = '{direction}') AS {direction}_count")
        columns += [
            f"if(side = '{direction}', amount, NULL) AS {direction}_{measure}"
            for measure in ("sum", "max")
        ]
    return (
        records.selectExpr(_AFFECTED_ACCOUNTS_EXPR, "amount")
        .where("account_id IS NOT NULL")
        .selectExpr(*columns)
    )


def _aggregate_by_account(deltas: DataFrame) -> DataFrame:
    measures = [name for name in deltas.columns if name != "account_id"]
    agg_exprs = [
        (F.sum if name.endswith(("_count", "_sum")) else F.max)(name).alias(name)
        for name in measures
    ]
    return deltas.groupBy("account_id").agg(*agg_exprs)

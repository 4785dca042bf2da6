"""Stream the feed into catalog tables that can be queried by name in SQL during ingestion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, countDistinct
from pyspark.sql.streaming import StreamingQuery

from hopweave.domains.finance.messages import (
    MESSAGE_FIELDS,
    RECORD_TYPES,
    classify_messages,
    get_field_type,
    cast_field,
)
from hopweave.operators.dedup import union_all
from hopweave.operators.joins import with_counts
from hopweave.plans.concurrency import run_concurrently
from hopweave.sinks.catalog import create_namespace
from hopweave.sources.folders import Folder
from hopweave.streaming.ingest import StreamGroup, append_to_table, configure_writer

# Per-type SQL templates that convert equal values to identical strings. Other types use a plain cast.
_CANONICAL_STRING_EXPRS = {
    "timestamp": "string(unix_micros({}))",
    "double": "string({} + 0D)",
}


def start_catalog_streams(
    feed: DataFrame, namespace: str, root: str, interval: str | None = None
) -> StreamGroup:
    """Append each record to the table in `namespace` named after its lowercased label, skipping invalid messages.

    One stream parses the feed and stages its records partitioned by label; one stream per table then reads only its
    own partition. Each message is parsed once regardless of the number of tables, and the catalog holds no per-batch
    state. Staged files and checkpoints are stored under `root`, so a later call resumes from there. Convert broker
    messages with `decode_topic_messages` first.
    """
    spark = feed.sparkSession
    root = Folder(spark, root).uri()
    create_namespace(spark, namespace)
    fields = [
        cast_field(name, f"document.{name}").alias(name) for name in MESSAGE_FIELDS
    ]
    typed = (
        classify_messages(feed)
        .where("record_key IS NOT NULL")
        .select(*fields, "destination")
    )
    parse_stream = configure_writer(
        typed.writeStream.partitionBy("destination"),
        f"{root}/records/progress",
        interval,
    )
    parse_stream = parse_stream.start(f"{root}/records/rows", format="parquet")
    if interval is None:
        parse_stream.awaitTermination()

    def start_table_stream(label: str) -> StreamingQuery:
        records = spark.readStream.schema(typed.schema).parquet(f"{root}/records/rows")
        label_records = records.where(col("destination") == label).select(
            *RECORD_TYPES[label].fields
        )
        return append_to_table(
            label_records,
            _table(namespace, label),
            f"{root}/tables/{label.lower()}",
            interval,
        )

    return StreamGroup(
        parse_stream, run_concurrently(spark, start_table_stream, RECORD_TYPES)
    )


def profile_fields(spark: SparkSession, namespace: str) -> DataFrame:
    """Count rows (`table_rows`), non-null values (`filled`) and `distinct_values` for each table and field."""

    def unpivot_table(label: str) -> DataFrame:
        map_entries = [
            f"'{name}', {_CANONICAL_STRING_EXPRS.get(get_field_type(name), 'string({})').format(name)}"
            for name in RECORD_TYPES[label].fields
        ]
        unpivot_expr = f"explode(map({', '.join(map_entries)})) AS (field, value)"
        return spark.table(_table(namespace, label)).selectExpr(
            f"'{label.lower()}' AS table_name", unpivot_expr
        )

    counts = (
        union_all(map(unpivot_table, RECORD_TYPES))
        .groupBy("table_name", "field")
        .agg(
            count("*").alias("table_rows"),
            count("value").alias("filled"),
            countDistinct("value").alias("distinct_values"),
        )
    )
    pairs = [
        f"('{label.lower()}', '{name}')"
        for label, record_type in RECORD_TYPES.items()
        for name in record_type.fields
    ]
    declared_fields = spark.sql(f"VALUES {', '.join(pairs)}").toDF(
        "table_name", "field"
    )
    return with_counts(declared_fields, counts, declared_fields.columns)


def _table(namespace: str, label: str) -> str:
    return f"{namespace}.{label.lower()}"

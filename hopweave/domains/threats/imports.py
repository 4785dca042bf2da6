"""Import pulse files into tables. Imports are idempotent and accept batches of any size."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, create_map, explode, lit

from hopweave.domains.threats.documents import (
    LISTS,
    PULSE_FIELDS,
    get_valid_pulses,
    explode_indicators,
    parse_pulse_files,
)
from hopweave.functions.text import content_hash
from hopweave.operators.dedup import latest_per_key, union_all
from hopweave.operators.joins import skew_join, with_counts
from hopweave.operators.merge import (
    find_new_rows,
    union_with_stored,
    new_dictionary_entries,
)
from hopweave.plans.staging import checkpoint, stage
from hopweave.sinks.store import TableStore
from hopweave.sources.files import read_documents

# Table name -> (key columns, ordering columns that determine the latest row).
UPSERT_TABLES = {
    "pulse": (["pulse_id"], ["file_id"]),
    "indicator": (["indicator_id"], ["file_id", "entry_no"]),
    "source_file": (["file_name"], ["file_id"]),
}


def read_upserted_table(store: TableStore, name: str) -> DataFrame:
    """Return the latest row per key from a table in `UPSERT_TABLES`."""
    return store.latest(name, *UPSERT_TABLES[name])


def import_pulses(downloads: DataFrame, store: TableStore) -> None:
    """Upsert `pulse` and `indicator`, insert new `pulse_indicator` links, and record skipped files in `bad_files`."""
    _upsert_pulses(downloads.withColumn("file_name", lit(None).cast("string")), store)


def import_pulse_folder(path: str, store: TableStore) -> None:
    """Import the JSON files under a directory in the same way as `import_pulses`.

    The `source_file` table tracks each file's name and content hash. Only new or changed files are processed, so
    reimporting an unchanged directory is a no-op.
    """
    files = read_documents(store.spark, path, _get_next_file_id(store)).withColumn(
        "content_hash", content_hash("body")
    )
    imported_files = (
        read_upserted_table(store, "source_file")
        if "source_file" in store.names()
        else None
    )
    changed_files = stage(
        find_new_rows(imported_files, files, ["file_name", "content_hash"])
    )
    file_metadata = changed_files.select("file_name", "content_hash", "file_id")
    _upsert_pulses(
        changed_files.withColumn("kind", lit("pulse")), store, source_file=file_metadata
    )


def _upsert_pulses(
    downloads: DataFrame, store: TableStore, **extra_upserts: DataFrame
) -> None:
    files = checkpoint(parse_pulse_files(downloads, "file_name").drop(*LISTS))
    pulses = files.where("good").select("pulse_id", *PULSE_FIELDS, "file_id")
    entries = explode_indicators(files.where("good"), "pulse_id", "file_id")
    links = entries.select("pulse_id", "indicator_id")
    reason_expr = "if(readable, 'missing_field', 'unreadable') AS reason"
    bad_files = files.where("NOT good").selectExpr("file_id", "file_name", reason_expr)
    upserts = {"pulse": pulses, "indicator": entries.drop("pulse_id"), **extra_upserts}
    store.commit(
        append={
            **{
                name: latest_per_key(df, *UPSERT_TABLES[name])
                for name, df in upserts.items()
            },
            "pulse_indicator": find_new_rows(
                store.get("pulse_indicator"), links, links.columns
            ),
            "bad_files": find_new_rows(store.get("bad_files"), bad_files, ["file_id"]),
        },
    )


def _get_next_file_id(store: TableStore) -> int:
    """Return an ID above all imported file IDs, used to start numbering files that have none."""
    if "pulse" not in store.names():
        return 1
    file_ids = (
        store["pulse"].select("file_id").union(store["bad_files"].select("file_id"))
    )
    return file_ids.selectExpr("coalesce(max(file_id), 0) + 1").first()[0]


def summarize_imported_pulses(store: TableStore) -> DataFrame:
    """Return each stored pulse with its total and active indicator counts."""
    pulse_indicators = skew_join(
        store["pulse_indicator"],
        read_upserted_table(store, "indicator"),
        "indicator_id",
    )
    counts = pulse_indicators.groupBy("pulse_id").agg(
        count("*").alias("indicators"), count_if("is_active").alias("active_indicators")
    )
    return with_counts(
        read_upserted_table(store, "pulse").drop("file_id"), counts, "pulse_id"
    )


def import_dictionaries(downloads: DataFrame, store: TableStore) -> None:
    """Append new rows to each list field's dictionary table and `pulse_<list>` link table, keeping IDs stable."""
    lists_by_name = create_map(
        *[column for name in LISTS for column in (lit(name), col(name))]
    )
    pulse_entries = checkpoint(
        get_valid_pulses(downloads)
        .select("pulse_id", explode(lists_by_name).alias("dictionary", "entries"))
        .select("pulse_id", "dictionary", explode("entries").alias("entry"))
        .where("entry IS NOT NULL")
    )
    key_columns = ["dictionary", "entry"]
    existing_entries = _union_list_tables(store, prefix="")
    new_entries = checkpoint(
        new_dictionary_entries(existing_entries, pulse_entries, key_columns, "entry_id")
    )
    links = skew_join(
        pulse_entries, union_with_stored(existing_entries, new_entries), key_columns
    ).drop("entry")
    new_links = checkpoint(
        find_new_rows(_union_list_tables(store, prefix="pulse_"), links, links.columns)
    )
    store.commit(
        append={
            prefix + name: df.where(col("dictionary") == name).drop("dictionary")
            for prefix, df in (("", new_entries), ("pulse_", new_links))
            for name in LISTS
        }
    )


def read_dictionary_links(store: TableStore) -> DataFrame:
    """Return all links between pulses and dictionary entries, with the number of `pulses` per entry."""
    links = _union_list_tables(store, prefix="pulse_").drop("dictionary")
    entries = _union_list_tables(store, prefix="").join(
        links.groupBy("entry_id").agg(count("*").alias("pulses")), "entry_id"
    )
    return skew_join(links, entries, "entry_id").select(
        "pulse_id", "dictionary", "entry", "entry_id", "pulses"
    )


def _union_list_tables(store: TableStore, prefix: str) -> DataFrame | None:
    if prefix + LISTS[0] not in store.names():
        return None
    return union_all(
        store[prefix + name].withColumn("dictionary", lit(name)) for name in LISTS
    )

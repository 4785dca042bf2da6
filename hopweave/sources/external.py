"""Read external tables in place from relational databases, document stores, lakehouse catalogs and directories."""

import os
import re
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from hopweave.graph.declaration import DeclarationError, TableName, load_graph
from hopweave.graph.model import PropertyGraph
from hopweave.sources.jdbc import DEFAULT_CONNECTIONS, read_jdbc
from hopweave.sources.lakehouse import (
    LAKEHOUSE_TYPES,
    SESSION_CATALOG,
    catalog_settings,
    spark_catalog_name,
)

Catalog = Mapping[str, Any]


def connect_graph(spark: SparkSession, declaration: Mapping[str, Any]) -> PropertyGraph:
    """Load a declared graph, reading each table in place from its catalog.

    Each system's connector must be on Spark's classpath. `${ENV:NAME}` in a catalog's settings expands to
    an environment variable, which keeps secrets out of the declaration. Named lakehouse catalogs are registered with the
    session here; Delta Lake, Hudi and Hive require a session built with `session_settings`.
    """
    catalogs = _catalogs_by_name(declaration)
    for setting, value in session_settings(declaration).items():
        if setting.startswith("spark.sql.catalog.") and not setting.endswith(
            SESSION_CATALOG
        ):
            spark.conf.set(setting, value)
        elif not set(value.split(",")) <= set(
            (spark.conf.get(setting, None) or "").split(",")
        ):
            raise DeclarationError(
                f"{setting} must be set when the session starts; see session_settings"
            )

    def resolve_table(name: TableName) -> DataFrame:
        if name.catalog not in catalogs:
            raise DeclarationError(f"unknown catalog {name.catalog}")
        return read_external(spark, catalogs[name.catalog], name)

    return load_graph(declaration, resolve_table)


def session_settings(declaration: Mapping[str, Any]) -> dict[str, str]:
    """Return the Spark settings for a declaration's lakehouse catalogs, to pass to `build_session`."""
    settings: dict[str, str] = {}
    for catalog in _catalogs_by_name(declaration).values():
        for name, value in (
            catalog_settings(catalog) if catalog["type"] in LAKEHOUSE_TYPES else {}
        ).items():
            if settings.setdefault(name, _expand_env_vars(value)) != _expand_env_vars(
                value
            ):
                raise DeclarationError(
                    f"two catalogs need different values of {name}, which one session can't have"
                )
    return settings


def read_external(spark: SparkSession, catalog: Catalog, name: TableName) -> DataFrame:
    """Read a table from a catalog, with predicate pushdown and column pruning where the connector supports them.

    JDBC reads are partitioned by key; see `read_jdbc`. A catalog may set `connections` and `keyHash` under `jdbc`.
    """
    if catalog["type"] in LAKEHOUSE_TYPES:
        return spark.table(
            f"`{spark_catalog_name(catalog)}`.`{name.schema}`.`{name.table}`"
        )
    source, options = reader_settings(catalog, name)
    if source == "jdbc":
        jdbc = catalog["jdbc"]
        return read_jdbc(
            spark,
            options,
            name.key,
            int(jdbc.get("connections", DEFAULT_CONNECTIONS)),
            jdbc.get("keyHash"),
        )
    return spark.read.load(format=source, **options)


def reader_settings(catalog: Catalog, name: TableName) -> tuple[str, dict[str, str]]:
    """Return the Spark data source format and reader options for a table.

    A catalog's `tables` may hold additional per-table options, such as a document `schema` or, for a
    relational table, a `partitionColumn` other than its key.
    """
    if "jdbc" in catalog:
        jdbc = catalog["jdbc"]
        source = "jdbc"
        options = {
            "url": jdbc["jdbcUri"],
            "dbtable": f"{name.schema}.{name.table}",
            "user": jdbc.get("username"),
            "password": jdbc.get("password"),
            "driver": jdbc.get("driverClass"),
            "fetchsize": "10000",
        }
    elif catalog["type"] == "mongodb":
        source = "mongodb"
        options = {
            "connection.uri": catalog["uri"],
            "database": name.schema,
            "collection": name.table,
        }
    elif catalog["type"] == "files":
        source = catalog["format"]
        options = {"path": f"{catalog['location']}/{name.schema}/{name.table}"}
    else:
        raise DeclarationError(
            f"catalog {catalog['name']} has the unknown type {catalog['type']}"
        )
    options.update(catalog.get("tables", {}).get(name.table, {}))
    return source, {
        option: _expand_env_vars(str(value))
        for option, value in options.items()
        if value is not None
    }


def _catalogs_by_name(declaration: Mapping[str, Any]) -> dict[str, Catalog]:
    return {
        entry["name"]: entry
        for entry in declaration.get("catalogs") or declaration.get("catalog", [])
    }


def _expand_env_vars(setting: str) -> str:
    def resolve_env_var(match: re.Match) -> str:
        if match[1] not in os.environ:
            raise DeclarationError(f"the environment variable {match[1]} is not set")
        return os.environ[match[1]]

    return re.sub(r"\$\{ENV:(\w+)\}", resolve_env_var, setting)

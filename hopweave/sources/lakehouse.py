"""Build Spark settings for connecting to a declared lakehouse catalog's `metastore` and `storage`."""

from collections.abc import Mapping
from typing import Any

from hopweave.graph.declaration import DeclarationError

LAKEHOUSE_TYPES = ("iceberg", "deltalake", "hudi", "hive")
SESSION_CATALOG = "spark_catalog"

# Iceberg catalog properties for each metastore type.
_ICEBERG_METASTORES = {
    "rest": {"type": "rest"},
    "hms": {"type": "hive"},
    "glue": {"type": "glue"},
    "s3tables": {"catalog-impl": "software.amazon.s3tables.iceberg.S3TablesCatalog"},
}
# Catalog and SQL extension classes for table formats that override the session catalog.
_SESSION_PLUGINS = {
    "deltalake": (
        "org.apache.spark.sql.delta.catalog.DeltaCatalog",
        "io.delta.sql.DeltaSparkSessionExtension",
    ),
    "hudi": (
        "org.apache.spark.sql.hudi.catalog.HoodieCatalog",
        "org.apache.spark.sql.hudi.HoodieSparkSessionExtension",
    ),
}
# Maps each declared S3 storage field to its (Iceberg, Hadoop) property names.
_S3_OPTIONS = {
    "endpoint": ("s3.endpoint", "endpoint"),
    "region": ("client.region", "endpoint.region"),
    "accessKey": ("s3.access-key-id", "access.key"),
    "secretKey": ("s3.secret-access-key", "secret.key"),
    "enablePathStyleAccess": ("s3.path-style-access", "path.style.access"),
}


def spark_catalog_name(catalog: Mapping[str, Any]) -> str:
    """Return the catalog's name in Spark. Only Iceberg can access a Hive metastore through a named catalog."""
    uses_session_catalog = (
        catalog["type"] != "iceberg" and _metastore_type(catalog) == "hms"
    )
    declared_name = catalog.get("metastore", {}).get(
        "databricksCatalogName", catalog["name"]
    )
    return catalog.get(
        "sparkCatalog", SESSION_CATALOG if uses_session_catalog else declared_name
    )


def catalog_settings(catalog: Mapping[str, Any]) -> dict[str, str]:
    """Return a catalog's Spark settings. Empty if it declares no metastore, as the session must already have it."""
    if "metastore" not in catalog:
        return {}
    prefix = f"spark.sql.catalog.{spark_catalog_name(catalog)}"
    settings = (
        _iceberg_settings if catalog["type"] == "iceberg" else _hadoop_settings
    )(catalog, prefix)
    return {name: str(value) for name, value in settings.items() if value is not None}


def _metastore_type(catalog: Mapping[str, Any]) -> str:
    return catalog.get("metastore", {}).get("type", "").lower()


def _unknown_metastore_error(catalog: Mapping[str, Any]) -> DeclarationError:
    return DeclarationError(
        f"catalog {catalog['name']} has the unknown metastore type {_metastore_type(catalog)}"
    )


def _iceberg_settings(catalog: Mapping[str, Any], prefix: str) -> dict[str, Any]:
    metastore = catalog["metastore"]
    storage = catalog.get("storage", {})
    if _metastore_type(catalog) not in _ICEBERG_METASTORES:
        raise _unknown_metastore_error(catalog)
    options = {
        **_ICEBERG_METASTORES[_metastore_type(catalog)],
        "uri": metastore.get("uri") or metastore.get("hiveMetastoreUrl"),
        "warehouse": metastore.get("warehouse"),
        "client.region": metastore.get("region"),
    }
    if storage.get("type", "").upper() == "S3":
        options["io-impl"] = "org.apache.iceberg.aws.s3.S3FileIO"
        options |= {
            option: storage[field]
            for field, (option, _) in _S3_OPTIONS.items()
            if field in storage
        }
    return {prefix: "org.apache.iceberg.spark.SparkCatalog"} | {
        f"{prefix}.{name}": v for name, v in options.items()
    }


def _hadoop_settings(catalog: Mapping[str, Any], prefix: str) -> dict[str, Any]:
    metastore = catalog["metastore"]
    storage = catalog.get("storage", {})
    settings = {
        f"spark.hadoop.fs.s3a.{option}": storage.get(field)
        for field, (_, option) in _S3_OPTIONS.items()
    }
    settings["spark.hadoop.fs.s3a.connection.ssl.enabled"] = storage.get("enableSsl")
    plugin, extension = _SESSION_PLUGINS.get(catalog["type"], (None, None))
    settings |= {
        f"spark.sql.catalog.{SESSION_CATALOG}": plugin,
        "spark.sql.extensions": extension,
    }
    match _metastore_type(catalog):
        case "hms":
            return settings | {
                "spark.sql.catalogImplementation": "hive",
                "spark.hadoop.hive.metastore.uris": metastore["hiveMetastoreUrl"],
            }
        case "unity":
            return settings | {
                prefix: "io.unitycatalog.spark.UCSingleCatalog",
                f"{prefix}.uri": metastore["host"],
                f"{prefix}.token": metastore.get("token", ""),
            }
    raise _unknown_metastore_error(catalog)

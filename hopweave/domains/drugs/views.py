"""Graph vertex and edge tables derived from the source tables."""

from pyspark.sql import DataFrame

from hopweave.domains.drugs.tables import ADVERSE_TABLES, PRODUCT_KEY, PRODUCT_TABLES
from hopweave.functions.text import stable_id
from hopweave.operators.dedup import number_duplicates, union_all
from hopweave.operators.joins import skew_join, tiled_join
from hopweave.plans.staging import checkpoint
from hopweave.sinks.store import TableStore
from hopweave.sources.files import TableLoader

VOCABULARIES = ("adverse_event", "umls", "snomed", "umls_to_doid", "snomed_to_doid")
VOCABULARY_SOURCES = (*ADVERSE_TABLES, "doid_xref", "omop_relationship")
BRIDGE_TABLES = ("drug_to_atc", "interaction", "product_exclusivity", "drug_product")
BRIDGE_SOURCES = ("struct2atc", "atc_ddd", "ddi", "drug_class", *PRODUCT_TABLES)


def write_vocabularies(load_table: TableLoader, store: TableStore) -> None:
    """Write the adverse event and disease vocabularies and their mappings, each with a CSV copy named `<name>_csv`."""
    mappings = load_table("doid_xref")
    relationships = load_table("omop_relationship")
    umls = mappings.where("startswith(source, 'UMLS_CUI')").selectExpr(
        "xref AS code", "doid"
    )
    snomed = mappings.where("startswith(source, 'SNOMED')").selectExpr(
        "try_cast(xref AS bigint) AS code", "doid"
    )
    diseases = {
        "umls": umls.select("code").union(relationships.select("umls_cui")),
        "snomed": snomed.select("code").union(relationships.select("snomed_id")),
        "umls_to_doid": umls,
        "snomed_to_doid": snomed,
    }
    terms = union_all(
        load_table(name).selectExpr("term_code AS code", "term_name")
        for name in ADVERSE_TABLES
    )
    views = {
        "adverse_event": terms,
        **{name: df.where("code IS NOT NULL") for name, df in diseases.items()},
    }
    store.commit({name: df.distinct() for name, df in views.items()})
    store.commit({f"{name}_csv": store[name] for name in views}, file_format="csv")


def read_vocabulary_entries(store: TableStore) -> DataFrame:
    """Union all stored vocabularies into a common schema: `view_name`, `code` and `detail`."""

    def read_entries(name: str) -> DataFrame:
        view = store[name]
        detail_expr = view.columns[1] if len(view.columns) > 1 else "NULL"
        return view.selectExpr(
            f"'{name}' AS view_name",
            "string(code) AS code",
            f"string({detail_expr}) AS detail",
        )

    return union_all(read_entries(name) for name in VOCABULARIES)


def write_bridge_tables(load_table: TableLoader, store: TableStore) -> None:
    """Write four edge tables with columns `edge_id`, `from_id`, `to_id` and `detail`. IDs are deterministic."""
    routes = checkpoint(
        load_table("atc_ddd").selectExpr("id AS route_id", "atc_code", "route")
    )
    atc_codes = checkpoint(load_table("struct2atc"))
    classes = checkpoint(load_table("drug_class").select("id", "name"))
    without_route = skew_join(
        atc_codes, routes.select("atc_code").distinct(), "atc_code", "left_anti"
    )
    classifications = union_all(
        [tiled_join(atc_codes, routes, ["atc_code"]), without_route]
    )
    interactions = load_table("ddi")
    for join_key, endpoint in (("drug_class1", "from_id"), ("drug_class2", "to_id")):
        interactions = tiled_join(
            checkpoint(interactions), classes.toDF(endpoint, join_key), [join_key]
        )
    exclusive = tiled_join(
        checkpoint(load_table("ob_product")),
        checkpoint(load_table("ob_exclusivity")),
        PRODUCT_KEY,
    )
    products = number_duplicates(load_table("struct2obprod"), "copy")
    store.commit(
        {
            "drug_to_atc": classifications.selectExpr(
                "concat_ws('/', id, route_id) AS edge_id",
                "struct_id AS from_id",
                "atc_code AS to_id",
                "route AS detail",
            ),
            "interaction": interactions.selectExpr(
                "concat_ws('/', id, from_id, to_id) AS edge_id",
                "from_id",
                "to_id",
                "risk AS detail",
            ),
            "product_exclusivity": exclusive.selectExpr(
                "concat_ws('/', prod_id, id) AS edge_id",
                "prod_id AS from_id",
                "id AS to_id",
                "string(NULL) AS detail",
            ),
            "drug_product": products.withColumn(
                "edge_id", stable_id(*products.columns)
            ).selectExpr(
                "edge_id",
                "struct_id AS from_id",
                "prod_id AS to_id",
                "strength AS detail",
            ),
        }
    )


def read_bridge_edges(store: TableStore) -> DataFrame:
    """Union all stored edge tables into a common schema, casting endpoint IDs to strings."""
    return union_all(
        store[name].selectExpr(
            f"'{name}' AS view_name",
            "edge_id",
            "string(from_id) AS from_id",
            "string(to_id) AS to_id",
            "detail",
        )
        for name in BRIDGE_TABLES
    )

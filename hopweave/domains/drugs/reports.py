"""Drug safety, mechanism of action and substitution reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, countDistinct

from hopweave.domains.drugs.tables import PRODUCT_KEY
from hopweave.operators.joins import semi_join, skew_join, tiled_join
from hopweave.operators.ordered import number_rows
from hopweave.plans.staging import checkpoint
from hopweave.sources.files import TableLoader


def find_adverse_signals(load_table: TableLoader) -> DataFrame:
    """Return adverse events whose likelihood ratio exceeds its threshold, numbered per drug by ascending ratio."""
    signals = load_table("adverse_all").where(
        "term_code IS NOT NULL AND llr > llr_threshold"
    )
    drug_signals = skew_join(signals, load_table("structures"), "struct_id").selectExpr(
        "id AS report_id",
        "struct_id",
        "name AS drug_name",
        "term_code",
        "term_name",
        "llr",
        "llr_threshold",
    )
    numbered = number_rows(
        drug_signals, "signal_no", order=["llr", "report_id"], by=["struct_id"]
    )
    return numbered.withColumn("signal_no", col("signal_no").cast("int"))


def get_market_status(load_table: TableLoader, agency: str) -> DataFrame:
    """Return every drug with flags for whether it is `approved` by the agency and `marketed` in any formulation."""
    approvals = (
        load_table("approval")
        .where(col("agency") == agency)
        .groupBy("struct_id")
        .count()
    )
    return (
        load_table("structures")
        .join(approvals, "struct_id", "left")
        .selectExpr(
            "struct_id",
            "name AS drug_name",
            "count IS NOT NULL AS approved",
            "coalesce(formulations > 0, false) AS marketed",
        )
    )


def get_mechanism_targets(
    load_table: TableLoader, organism: str, agency: str
) -> DataFrame:
    """Return the mechanism-of-action targets for an organism, with each drug's market status."""
    mechanisms = load_table("activity").where(
        (col("moa") == 1) & (col("organism") == organism)
    )
    mechanism_targets = skew_join(mechanisms, load_table("drug_target"), "target_id")
    return skew_join(
        mechanism_targets, get_market_status(load_table, agency), "struct_id"
    ).selectExpr(
        "id AS activity_id",
        "struct_id",
        "drug_name",
        "name AS target_name",
        "act_value",
        "approved",
        "marketed",
    )


def find_class_alternatives(load_table: TableLoader) -> DataFrame:
    """Find each drug's alternatives: drugs with a shared ATC class, a different stem and a non-exclusive product."""
    exclusive_keys = load_table("ob_exclusivity").select(*PRODUCT_KEY).distinct()
    non_exclusive_products = skew_join(
        load_table("ob_product"), exclusive_keys, PRODUCT_KEY, "left_anti"
    )
    product_counts = semi_join(
        load_table("struct2obprod"), "prod_id", non_exclusive_products
    ).groupBy("struct_id")
    product_counts = product_counts.agg(countDistinct("prod_id").alias("free_products"))

    drugs = (
        load_table("structures")
        .where("stem IS NOT NULL")
        .join(product_counts, "struct_id", "left")
    )
    members = checkpoint(
        skew_join(
            load_table("struct2atc").select("struct_id", "atc_code").distinct(),
            drugs,
            "struct_id",
        )
    )
    candidates = members.where("free_products > 0").selectExpr(
        "atc_code",
        "struct_id AS alternative_id",
        "name AS alternative_name",
        "stem AS other_stem",
        "free_products",
    )
    return (
        tiled_join(
            members.select("atc_code", "struct_id", "stem"), candidates, ["atc_code"]
        )
        .where("stem != other_stem")
        .groupBy("struct_id", "alternative_id", "alternative_name")
        .agg(
            count("*").alias("shared_classes"),
            F.max("free_products").alias("free_products"),
        )
    )

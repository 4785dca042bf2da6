"""Source table schemas. The other modules take a `TableLoader` that returns a table's cleaned rows by name."""

from hopweave.sources.csv_exports import CsvLayout

# Adverse event reports: overall, by sex, and for geriatric and pediatric patients.
ADVERSE_TABLES = (
    "adverse_all",
    "adverse_female",
    "adverse_male",
    "adverse_ger",
    "adverse_ped",
)

DRUG_TABLES = {
    "structures": CsvLayout("struct_id bigint, name, stem, formulations int"),
    **dict.fromkeys(
        ADVERSE_TABLES,
        CsvLayout(
            "id bigint, struct_id bigint, term_code bigint, term_name, llr double, llr_threshold double"
        ),
    ),
    "struct2atc": CsvLayout("id bigint, struct_id bigint, atc_code"),
    "atc_ddd": CsvLayout("id bigint, atc_code, route"),
    "drug_class": CsvLayout("id bigint, name"),
    "ddi": CsvLayout("id bigint, drug_class1, drug_class2, risk"),
    "ob_product": CsvLayout("prod_id bigint, appl_no, product_no"),
    "struct2obprod": CsvLayout(
        "struct_id bigint, prod_id bigint, strength", key_fields=0
    ),
    "ob_exclusivity": CsvLayout("id bigint, appl_no, product_no"),
    "doid_xref": CsvLayout("id bigint, doid, source, xref"),
    "omop_relationship": CsvLayout(
        "id bigint, struct_id bigint, umls_cui, snomed_id bigint"
    ),
    "approval": CsvLayout("id bigint, struct_id bigint, agency"),
    "drug_target": CsvLayout("target_id bigint, name"),
    "activity": CsvLayout(
        "id bigint, struct_id bigint, target_id bigint, moa int, organism, act_value double"
    ),
}

PRODUCT_TABLES = ("ob_product", "ob_exclusivity", "struct2obprod")
# Composite join key between a product and its exclusivities.
PRODUCT_KEY = ["appl_no", "product_no"]

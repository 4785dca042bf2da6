from tests.worked import csv_lines

TABLES = csv_lines(
    "drug",
    structures="1,one,-ol,2 | 2,two,-in,0 | 3,three,,",
    adverse_all="1,1,50,rash,3,1 | 2,1,60,,3,2 | 3,1,50,rash,2,2 | 4,9,50,rash,9,1",
    adverse_ped="1,1,70,cough,9,1",
    struct2atc="1,1,A | 2,2,A | 3,3,A | 4,2,B",
    atc_ddd="1,B,oral | 2,B,nasal",
    drug_class="1,acids | 2,acids | 3,bases",
    ddi="1,acids,bases,high | 2,acids,,low",
    ob_product="10,N1,1 | 20,N1,2",
    struct2obprod="1,10,5mg | 2,20,1mg | 2,20,1mg | 3,20,",
    ob_exclusivity="7,N1,1",
    doid_xref="1,D1,UMLS_CUI_2020,C01 | 2,D1,SNOMEDCT,007 | 3,D2,SNOMEDCT,x | 4,D2,umls_cui,C02",
    omop_relationship="1,1,C01,8",
    approval="1,1,FDA | 2,1,FDA | 3,2,EMA",
    drug_target="5,kinase",
    activity="1,1,5,1,Homo sapiens,7.5 | 2,2,5,1,Homo sapiens, | 3,1,5,0,Homo sapiens,1 | 4,1,6,1,Homo sapiens,1",
)

EXPECTED = {
    "drug_adverse_signals": [
        (1, 1, "one", 50, "rash", 3.0, 1.0, 1),
        (2, 1, "one", 60, None, 3.0, 2.0, 2),
    ],
    "drug_class_alternatives": [(1, 2, "two", 1, 1)],
    "drug_mechanism_targets": [
        (1, 1, "one", "kinase", 7.5, True, True),
        (2, 2, "two", "kinase", None, False, False),
    ],
    "drug_market_status": [
        (1, "one", True, True),
        (2, "two", False, False),
        (3, "three", False, False),
    ],
    "drug_bridge_views": [
        *[("drug_to_atc", drug_id, "A", None) for drug_id in "123"],
        *[("drug_to_atc", "2", "B", route) for route in ("oral", "nasal")],
        *[("interaction", class_id, "3", "high") for class_id in "12"],
        ("product_exclusivity", "10", "7", None),
        ("drug_product", "1", "10", "5mg"),
        *[("drug_product", "2", "20", "1mg")] * 2,
        ("drug_product", "3", "20", None),
    ],
    "drug_vocabulary_views": [
        *[
            ("adverse_event", *term)
            for term in (("50", "rash"), ("60", None), ("70", "cough"))
        ],
        ("umls", "C01", None),
        ("snomed", "7", None),
        ("snomed", "8", None),
        ("umls_to_doid", "C01", "D1"),
        ("snomed_to_doid", "7", "D1"),
    ],
}

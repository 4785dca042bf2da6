"""Cohort, blood test, metastasis and patient journey analyses for oncology data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit

from hopweave.domains.clinic.oncology_tables import (
    METASTASIS_ORDERS,
    blood_tests,
    events,
    with_pathology,
)
from hopweave.functions.columns import round_to_int
from hopweave.functions.elements import element_label
from hopweave.graph.model import PropertyGraph
from hopweave.graph.path_counts import count_non_backtracking_walks
from hopweave.operators.joins import skew_join

# The shortest cycle (patient -> test -> shared reference range -> test -> patient) has four edges.
MAX_JOURNEY_HOPS = 4

_RANGE_STATUS_EXPR = """CASE
    WHEN reading IS NULL OR isnan(reading) OR coalesce(normal_min, normal_max) IS NULL THEN NULL
    WHEN reading < normal_min THEN 'low'
    WHEN reading > normal_max THEN 'high'
    ELSE 'normal' END"""


def select_cohort(
    patients: DataFrame, youngest: int, oldest: int, treatment: str
) -> DataFrame:
    """Return tumour details for patients in an age range whose adjuvant flag column `treatment` is 'yes'."""
    in_cohort = col("age_at_initial_diagnosis").between(youngest, oldest) & (
        col(treatment) == "yes"
    )
    age = round_to_int("age_at_initial_diagnosis").alias("age")
    return with_pathology(
        patients.where(in_cohort).select("patient_id", age, "sex", "pathology")
    ).drop("pathology")


def classify_blood_tests(patients: DataFrame, reference_ranges: DataFrame) -> DataFrame:
    """Classify each blood test that has a reference range as low, normal or high for the patient's sex."""
    bound_exprs = [
        f"CASE sex WHEN 'male' THEN male_{bound} WHEN 'female' THEN female_{bound} END AS normal_{bound}"
        for bound in ("min", "max")
    ]
    tests = skew_join(blood_tests(patients, "sex"), reference_ranges, "loinc_name")
    return tests.selectExpr(
        "patient_id", "test_no", "loinc_name", "reading", *bound_exprs
    ).withColumn("verdict", expr(_RANGE_STATUS_EXPR))


def find_metastasis_chains(patients: DataFrame) -> DataFrame:
    """Return each chain of two or more consecutive metastases starting at a patient's first. Requires no joins."""
    candidates = patients.select(
        "patient_id",
        array(*[f"metastasis_{n}_locations" for n in METASTASIS_ORDERS]).alias(
            "places"
        ),
        array(*[f"days_to_metastasis_{n}" for n in METASTASIS_ORDERS]).alias("days"),
        explode(lit(list(METASTASIS_ORDERS[1:]))).alias("last_order"),
    )
    chains = candidates.where(
        "forall(sequence(0, last_order - 1), n -> places[n] IS NOT NULL AND days[n] IS NOT NULL)"
    )
    return chains.selectExpr(
        "patient_id",
        "last_order",
        "slice(places, 1, last_order) AS locations",
        "days[last_order - 1] - days[0] AS days_spanned",
    )


def build_journey_graph(
    patients: DataFrame, reference_ranges: DataFrame
) -> PropertyGraph:
    """Build a graph of patients, tumours, metastasis chains, and blood tests linked to their reference ranges."""
    metastases = events(patients, "metastasis").withColumn(
        "first_of", expr("if(event_order = 1, patient_id, NULL)")
    )
    return (
        PropertyGraph()
        .add_vertices("Patient", patients.select("patient_id", "sex"), "patient_id")
        .add_vertices(
            "Tumor",
            patients.where("pathology IS NOT NULL").select("patient_id", "pathology.*"),
            "patient_id",
        )
        .add_vertices("BloodTest", blood_tests(patients), "test_id")
        .add_vertices("Metastasis", metastases, "event_id")
        .add_vertices("ReferenceRange", reference_ranges, "loinc_name")
        .add_foreign_key("HAS_TUMOR", ("Patient", "id"), ("Tumor", "id"))
        .add_foreign_key("HAS_TEST", ("Patient", "id"), ("BloodTest", "patient_id"))
        .add_foreign_key(
            "HAS_RANGE", ("BloodTest", "loinc_name"), ("ReferenceRange", "id")
        )
        .add_foreign_key(
            "FIRST_METASTASIS", ("Patient", "id"), ("Metastasis", "first_of")
        )
        .add_foreign_key(
            "NEXT_METASTASIS", ("Metastasis", "id"), ("Metastasis", "prev_event_id")
        )
    )


def get_patient_journey(graph: PropertyGraph, patient_id: str) -> DataFrame:
    """Return the vertices within four undirected hops of a patient, with their minimum distance and path count."""
    start = graph.vertex(f"Patient[{patient_id}]").selectExpr("element_id AS id")
    walk_counts = count_non_backtracking_walks(start, graph.links(), MAX_JOURNEY_HOPS)
    return walk_counts.groupBy(
        col("end").alias("element_id"), element_label("end").alias("label")
    ).agg(F.min("hops").alias("min_hops"), F.sum("paths").alias("paths"))

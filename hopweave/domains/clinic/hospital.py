"""Transformations and reports for hospital admissions and diagnoses."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, countDistinct, desc, expr, lit

from hopweave.functions.text import concat_key
from hopweave.graph.match import Match
from hopweave.graph.model import PropertyGraph
from hopweave.operators.dedup import union_all
from hopweave.operators.joins import skew_join
from hopweave.operators.ranking import top_k
from hopweave.plans.staging import checkpoint
from hopweave.sinks.keyed import KeyedTable
from hopweave.sinks.store import TableStore

_ICD_CODE_KEY = ["icd_code", "icd_version"]

# Maps each patient complexity ranking to its (filter condition, score expression).
COMPLEXITY_RANKINGS = {
    "complex_care": (
        "condition_count >= 5 AND procedure_count >= 5",
        "condition_count + procedure_count",
    ),
    "multi_dimensional": (
        "condition_count >= 3 AND drug_count >= 10 AND measurement_count >= 100",
        "measurement_count",
    ),
}


def _full_icd_code() -> Column:
    return concat_key("_", *_ICD_CODE_KEY).alias("icd_code_full")


def diagnoses(patients: DataFrame) -> DataFrame:
    """Flatten nested admissions into one row per diagnosis."""
    admissions = patients.selectExpr(
        "patient_id", "inline(arrays_zip(admissions.hadm_id, admissions.diagnoses))"
    )
    return admissions.selectExpr("patient_id", "hadm_id", "inline(diagnoses)")


def load_tables(patients: DataFrame, icd_codes: DataFrame, store: TableStore) -> None:
    """Write `patient`, `admission`, `diagnosis` and `icd_code`. Diagnoses with unknown codes are kept."""
    admissions = patients.selectExpr(
        "patient_id", "inline(arrays_zip(admissions.hadm_id, admissions.admit_time))"
    )
    diagnosis_id = concat_key("_", "hadm_id", "seq_num").alias("diagnosis_id")
    store.commit(
        {
            "patient": patients.select(
                "patient_id", "sex", "smoking_status", "age_at_initial_diagnosis"
            ),
            "admission": admissions,
            "diagnosis": diagnoses(patients).select(
                "*", diagnosis_id, _full_icd_code()
            ),
            "icd_code": icd_codes.select(_full_icd_code(), "*"),
        }
    )


def read_graph(store: TableStore) -> PropertyGraph:
    """Return the Patient -> Admission -> Code graph. Tables are resolved lazily each time a query is built."""
    admission_key = ["patient_id", "hadm_id"]
    return (
        PropertyGraph()
        .add_vertices("Patient", lambda: store["patient"], "patient_id")
        .add_vertices("Admission", lambda: store["admission"], admission_key)
        .add_vertices("Code", lambda: store["icd_code"], _ICD_CODE_KEY)
        .add_edges(
            "ADMITTED",
            lambda: store["admission"],
            ("Patient", "patient_id"),
            ("Admission", admission_key),
        )
        .add_edges(
            "DIAGNOSED",
            lambda: store["diagnosis"],
            ("Admission", admission_key),
            ("Code", _ICD_CODE_KEY),
        )
    )


def get_diagnosis_titles(graph: PropertyGraph) -> DataFrame:
    """Return each patient's diagnoses with their titles, excluding codes missing from the ICD dictionary."""
    matches = (
        Match.start(graph, "Patient", "p")
        .out("ADMITTED", "stay")
        .out("DIAGNOSED", "code", edge="entry")
    )
    return matches.select(
        "p.id AS patient_id",
        "entry.diagnosis_id",
        "stay.id.part2 AS hadm_id",
        "stay.admit_time",
        "code.icd_code_full",
        "code.long_title",
    )


def publish_patients(
    patients: DataFrame, table_name: str, num_partitions: int | None = None
) -> KeyedTable:
    """Upsert patients into a catalog table partitioned for efficient single-patient updates."""
    table = KeyedTable.ensure(
        patients.sparkSession,
        table_name,
        patients.schema,
        ["patient_id"],
        num_partitions,
    )
    table.upsert(patients)
    return table


def build_patient_graph(table: KeyedTable) -> PropertyGraph:
    """Build a graph whose Patient vertices always reflect the current table contents."""
    return PropertyGraph().add_vertices("Patient", table.rows, "patient_id")


def update_patient(
    table: KeyedTable, patient_id: str, updates: Mapping[str, Column]
) -> None:
    """Update one patient's columns. Readers see the old partition until the rewrite completes."""
    table.update(col("patient_id") == patient_id, updates)


def find_recurring_conditions(
    patients: DataFrame, least_occurrences: int, k: int
) -> DataFrame:
    """Return the `k` most frequent (patient, ICD code) pairs with `least_occurrences` or more diagnoses."""
    coded_diagnoses = diagnoses(patients).dropna(subset=_ICD_CODE_KEY)
    counts = coded_diagnoses.groupBy("patient_id", *_ICD_CODE_KEY).agg(
        count("*").alias("occurrences")
    )
    recurring = counts.where(col("occurrences") >= least_occurrences)
    return top_k(recurring, k, [desc("occurrences"), "patient_id", *_ICD_CODE_KEY])


def rank_complex_patients(patients: DataFrame, k: int) -> DataFrame:
    """Return the top `k` patients per complexity ranking. Counts are computed without exploding the arrays."""

    def build_count_expr(field_path: str, alias: str) -> str:
        non_null_count = f"coalesce(array_size(array_compact(stay.{field_path})), 0)"
        return f"coalesce(aggregate(admissions, 0L, (total, stay) -> total + {non_null_count}), 0) AS {alias}"

    counts = checkpoint(
        patients.selectExpr(
            "patient_id",
            build_count_expr("diagnoses.icd_code", "condition_count"),
            build_count_expr("procedures", "procedure_count"),
            build_count_expr("drugs", "drug_count"),
            build_count_expr("measurements", "measurement_count"),
        )
    )
    return union_all(
        top_k(
            counts.where(filter_expr), k, [expr(score_expr).desc(), "patient_id"]
        ).select(
            lit(ranking).alias("ranking"), "patient_id", "place", *counts.columns[1:]
        )
        for ranking, (filter_expr, score_expr) in COMPLEXITY_RANKINGS.items()
    )


def find_comorbidities(
    patients: DataFrame, icd_codes: DataFrame, title: str
) -> DataFrame:
    """Return the comorbidities of patients with index condition `title`; `index_entries` counts its diagnoses."""
    titled_diagnoses = skew_join(diagnoses(patients), icd_codes, _ICD_CODE_KEY)
    is_index = col("long_title").eqNullSafe(title)
    cohort = (
        titled_diagnoses.where(is_index)
        .groupBy("patient_id")
        .agg(count("*").alias("index_entries"))
    )
    comorbidities = skew_join(titled_diagnoses.where(~is_index), cohort, "patient_id")
    return comorbidities.groupBy("patient_id", _full_icd_code(), "long_title").agg(
        count("*").alias("entries"),
        countDistinct("hadm_id").alias("admissions"),
        F.max("index_entries").alias("index_entries"),
    )

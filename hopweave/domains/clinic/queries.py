"""Clinical jobs and reports over `patients` and the `clinic` folder of `csv_lines`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from hopweave.domains.clinic import hospital, oncology, oncology_tables
from hopweave.domains.clinic.dictionaries import CLINIC_TABLES
from hopweave.functions.elements import element_id
from hopweave.functions.nested import list_length
from hopweave.operators.dedup import union_all
from hopweave.plans.staging import stage
from hopweave.sinks.catalog import create_scratch_namespace
from hopweave.sinks.store import TableStore
from hopweave.sources.csv_exports import CsvExport
from hopweave.sources.files import read_table


def _read_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "patients")


def _read_dictionary(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return CsvExport.read(spark, data_dir, "clinic", CLINIC_TABLES).table(table_name)


def oncology_tables_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and publish the oncology tables, and return all published events.

    Follow-up data arrives as numbered columns, which cannot be traversed as a graph. They are unpivoted to one row
    per patient, event kind and sequence number, each referencing the previous event.
    """
    store = TableStore.scratch(spark, "oncology")
    namespace = create_scratch_namespace(spark, "oncology")
    oncology_tables.export_tables(_read_patients(spark, data_dir), store)
    empty_tables = oncology_tables.publish_tables(store, namespace)
    return union_all(
        store[kind] if kind in empty_tables else spark.table(f"{namespace}.{kind}")
        for kind in oncology_tables.EVENT_KINDS
    )


def oncology_cohort_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tumour details for patients aged 50 to 70 who had adjuvant radiochemotherapy.

    One row per patient. A margin reported as below a limit, such as '<0.1', is parsed as that limit and flagged as
    censored.
    """
    return oncology.select_cohort(
        _read_patients(spark, data_dir),
        youngest=50,
        oldest=70,
        treatment="adjuvant_radiochemotherapy",
    )


def oncology_blood_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify blood tests against their reference ranges.

    One row per test that has a reference range. `verdict` uses sex-specific bounds, and is null if the reading or
    both bounds are missing.
    """
    return oncology.classify_blood_tests(
        _read_patients(spark, data_dir),
        _read_dictionary(spark, data_dir, "reference_ranges"),
    )


def oncology_metastasis_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's chains of consecutive metastases.

    One row per gap-free chain from the first metastasis to a later one, with its locations and the number of days
    it spans.
    """
    return oncology.find_metastasis_chains(_read_patients(spark, data_dir))


def oncology_patient_journey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all vertices within four hops of patient 031.

    One row per vertex, with the shortest distance and the number of paths without repeated edges. Other patients
    are reachable through shared reference ranges.
    """
    graph = oncology.build_journey_graph(
        _read_patients(spark, data_dir),
        _read_dictionary(spark, data_dir, "reference_ranges"),
    )
    return oncology.get_patient_journey(graph, patient_id="031")


def hospital_diagnosis_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the hospital tables and return each patient's diagnoses with their titles.

    One row per diagnosis whose code and version are in the ICD dictionary. Unmatched diagnoses are stored but not
    returned.
    """
    store = TableStore.scratch(spark, "hospital")
    hospital.load_tables(
        _read_patients(spark, data_dir),
        _read_dictionary(spark, data_dir, "d_icd_diagnoses"),
        store,
    )
    return hospital.get_diagnosis_titles(hospital.read_graph(store))


def hospital_recurring_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most frequent (patient, condition) pairs with at least five diagnoses.

    Identifies chronic cases by counting diagnoses per ICD code and version across all of a patient's admissions.
    """
    return hospital.find_recurring_conditions(
        _read_patients(spark, data_dir), least_occurrences=5, k=50
    )


def hospital_complex_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 patients for each of two complexity rankings.

    One ranks by the total of conditions and procedures; the other ranks patients with many conditions and drugs by
    measurement count.
    """
    return hospital.rank_complex_patients(_read_patients(spark, data_dir), k=20)


def hospital_comorbidities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the comorbidities of patients with aphasia.

    One row per patient and other known ICD code, across all of the patient's admissions.
    """
    icd_codes = _read_dictionary(spark, data_dir, "d_icd_diagnoses")
    comorbidities = hospital.find_comorbidities(
        _read_patients(spark, data_dir), icd_codes, title="Aphasia"
    )
    return comorbidities.withColumnRenamed("index_entries", "aphasia_entries")


def patient_update_reread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the stored age of patient 031 and return ages read from the same graph before and after.

    Only that patient's partition is rewritten. The graph is a view over the table, so it reflects the update without
    being reloaded. One row per patient.
    """
    table = hospital.publish_patients(
        _read_patients(spark, data_dir),
        f"{create_scratch_namespace(spark, 'clinic')}.patient",
    )
    graph = hospital.build_patient_graph(table)
    ages_before = stage(
        graph.vertices("Patient").selectExpr(
            "id", "age_at_initial_diagnosis AS age_before"
        )
    )
    hospital.update_patient(table, "031", {"age_at_initial_diagnosis": lit(99)})
    return (
        graph.vertices("Patient")
        .join(ages_before, "id")
        .select(
            element_id("Patient", "id").alias("element_id"),
            "sex",
            "smoking_status",
            "age_before",
            col("age_at_initial_diagnosis").alias("age_after"),
            list_length("admissions").alias("admissions"),
        )
    )

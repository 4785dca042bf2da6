"""Small lookup tables for the lab test names and diagnosis codes in patient records."""

from hopweave.sources.csv_exports import CsvLayout

CLINIC_TABLES = {
    "reference_ranges": CsvLayout(
        "loinc_name, male_min double, male_max double, female_min double, female_max double"
    ),
    "d_icd_diagnoses": CsvLayout("icd_code, icd_version int, long_title", key_fields=2),
}

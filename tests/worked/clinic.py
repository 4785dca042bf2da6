from tests.worked import csv_lines

_DIAGNOSES = [
    (seq_num, icd_code, 9)
    for seq_num, icd_code in enumerate(["A", "07", "07", "07", "07", "07", "7"], 1)
]
_ADMISSION = (5, None, _DIAGNOSES, ["cut"] * 5, None, None)
# The first patient's third metastasis has a null day offset, which leaves a gap in the sequence.
_METASTASES = ("lung", 30, "bone", 20, "skin", None, "liver", 90)

TABLES = csv_lines(
    "clinic", reference_ranges="iron,1,2,3,", d_icd_diagnoses="A,9,Aphasia | 07,9,Fever"
) | {
    "patients": (
        f"""patient_id string, sex string, age_at_initial_diagnosis double, adjuvant_radiochemotherapy string,
        blood_tests array<struct<loinc_name: string, reading: double, days_before_first_treatment: int>>,
        pathology struct<primary_tumor_site: string, pt_stage: string, closest_resection_margin_in_cm: string>,
        admissions array<struct<hadm_id: bigint, admit_time: timestamp,
            diagnoses: array<struct<seq_num: int, icd_code: string, icd_version: int>>,
            procedures: array<string>, drugs: array<string>, measurements: array<string>>>,
        {", ".join(f"metastasis_{n}_locations string, days_to_metastasis_{n} double" for n in (1, 2, 3, 4))},
        {", ".join(f"{name} string, days_to_{name} double" for name in ("recurrence", "progress_1", "progress_2"))},
        smoking_status string, adjuvant_radiotherapy string, adjuvant_systemic_therapy string""",
        [
            (
                "031",
                "male",
                70,
                "yes",
                [("iron", 2, 0)],
                ("throat", "T1", "<0.1"),
                [_ADMISSION],
                *_METASTASES,
            ),
            ("31", "female", 60, "Yes", [("zinc", 1, 0), ("iron", 2, 0)]),
        ],
    )
}

EXPECTED = {
    "oncology_blood_ranges": [
        ("031", 1, "iron", 2.0, 1.0, 2.0, "normal"),
        ("31", 2, "iron", 2.0, 3.0, None, "low"),
    ],
    "oncology_cohort_profile": [("031", 70, "male", "throat", "T1", 0.1, True)],
    "oncology_metastasis_chains": [("031", 2, ["lung", "bone"], -10.0)],
    "oncology_patient_journey": [
        (f"{label}[{key}]", label, hops, 1)
        for label, key, hops in [
            ("Tumor", "031", 1),
            ("Metastasis", "031_met_1", 1),
            ("Metastasis", "031_met_2", 2),
            ("BloodTest", "031_1", 1),
            ("ReferenceRange", "iron", 2),
            ("BloodTest", "31_2", 3),
            ("Patient", "31", 4),
        ]
    ],
    "oncology_tables_build": [
        ("031", "metastasis", 1, "031_met_1", "lung", 30, None),
        ("031", "metastasis", 2, "031_met_2", "bone", 20, "031_met_1"),
        ("031", "metastasis", 4, "031_met_4", "liver", 90, "031_met_3"),
        ("031", "first_metastasis", 1, "031_met_1", None, None, None),
        ("031", "adjuvant", 1, "031", None, None, None),
    ],
    "hospital_comorbidities": [("031", "07_9", "Fever", 5, 1, 1)],
    "hospital_complex_patients": [("complex_care", "031", 1, 7, 5, 0, 0)],
    "hospital_diagnosis_load": [
        ("031", "5_1", 5, None, "A_9", "Aphasia"),
        *[("031", f"5_{seq_num}", 5, None, "07_9", "Fever") for seq_num in range(2, 7)],
    ],
    "hospital_recurring_conditions": [("031", "07", 9, 5, 1)],
    "patient_update_reread": [
        ("Patient[031]", "male", None, 70.0, 99.0, 1),
        ("Patient[31]", "female", None, 60.0, 60.0, 0),
    ],
}

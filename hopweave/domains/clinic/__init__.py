"""Patient records: oncology follow-up and hospital stays.

Input: `patients` has one wide row per `patient_id`, with numbered follow-up columns, a `pathology` struct, and
the `blood_tests` and `admissions` arrays. `dictionaries` defines the CSV lookup tables for their codes.
"""

"""Normalize wide patient records into typed tables and event rows."""

import logging
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from hopweave.functions.columns import round_to_int
from hopweave.functions.nested import explode_with_position
from hopweave.functions.text import parse_censored_number, concat_key
from hopweave.plans.concurrency import run_concurrently
from hopweave.sinks.catalog import EmptyTableError, publish
from hopweave.sinks.store import TableStore

log = logging.getLogger(__name__)

METASTASIS_ORDERS = range(1, 5)
PROGRESSION_ORDERS = range(1, 3)
ADJUVANT_FLAGS = (
    "adjuvant_radiotherapy",
    "adjuvant_systemic_therapy",
    "adjuvant_radiochemotherapy",
)


class _EventSpec(NamedTuple):
    """Mapping from patient columns to one candidate event; `happened`, `days` and `locations` are SQL expressions."""

    kind: str
    happened: str
    order: int = 1
    series: str | None = None
    days: str = "NULL"
    locations: str = "NULL"

    def as_struct(self) -> str:
        event_id = (
            f"patient_id || '_{self.series}_{self.order}'"
            if self.series
            else "patient_id"
        )
        prev_event_id = (
            f"patient_id || '_{self.series}_{self.order - 1}'"
            if self.order > 1
            else "NULL"
        )
        return f"""struct(
            {self.happened} AS happened, {self.order} AS event_order, {event_id} AS event_id,
            string({self.locations}) AS locations, double({self.days}) AS days,
            string({prev_event_id}) AS prev_event_id)"""


def _iter_event_specs() -> Iterator[_EventSpec]:
    for n in METASTASIS_ORDERS:
        days = f"days_to_metastasis_{n}"
        locations = f"metastasis_{n}_locations"
        yield _EventSpec(
            "metastasis",
            f"{days} IS NOT NULL AND {locations} IS NOT NULL",
            n,
            "met",
            days,
            locations,
        )
    for n in PROGRESSION_ORDERS:
        yield _EventSpec(
            "progression",
            f"days_to_progress_{n} IS NOT NULL",
            n,
            "prog",
            f"days_to_progress_{n}",
        )
    yield _EventSpec(
        "first_metastasis", "metastasis_1_locations IS NOT NULL", series="met"
    )
    yield _EventSpec("first_progression", "progress_1 = 'yes'", series="prog")
    yield _EventSpec("recurrence", "recurrence = 'yes'", days="days_to_recurrence")
    yield _EventSpec("adjuvant", f"'yes' IN ({', '.join(ADJUVANT_FLAGS)})")


EVENT_KINDS = list(dict.fromkeys(spec.kind for spec in _iter_event_specs()))


def events(patients: DataFrame, kind: str) -> DataFrame:
    """Unpivot the follow-up columns into events of the given kind in a single pass."""
    event_structs = ", ".join(
        spec.as_struct() for spec in _iter_event_specs() if spec.kind == kind
    )
    candidates = patients.selectExpr(
        "patient_id", f"'{kind}' AS kind", f"inline(array({event_structs}))"
    )
    return (
        candidates.where("happened")
        .drop("happened")
        .withColumn("days", round_to_int("days"))
    )


def blood_tests(patients: DataFrame, *columns: str) -> DataFrame:
    """Return one row per blood test, with its position `test_no`, a unique `test_id` and the given patient columns."""
    exploded = explode_with_position(
        patients.select("patient_id", *columns, "blood_tests"),
        "blood_tests",
        "test",
        "test_no",
    )
    return exploded.select(
        concat_key("_", "patient_id", "test_no").alias("test_id"), "*", "test.*"
    ).drop("test")


def with_pathology(patients: DataFrame) -> DataFrame:
    """Add the tumour's site and stage, and its resection margin as `margin_cm` and `margin_censored`."""
    margin = col("pathology.closest_resection_margin_in_cm")
    return patients.select(
        "*",
        "pathology.primary_tumor_site",
        "pathology.pt_stage",
        parse_censored_number(margin).alias("margin_cm"),
        coalesce(margin.contains("<"), lit(False)).alias("margin_censored"),
    )


def export_tables(patients: DataFrame, store: TableStore) -> None:
    """Write `clinical`, `pathology`, `blood_test` and one table per event kind."""
    integer_columns = [
        name for name in patients.columns if name.startswith(("days_to_", "age_at_"))
    ]
    clinical = patients.drop("pathology", "blood_tests", "admissions")
    pathology = with_pathology(
        patients.select("patient_id", "pathology").where("pathology IS NOT NULL")
    )
    store.commit(
        {
            "clinical": clinical.withColumns(
                {name: round_to_int(name) for name in integer_columns}
            ),
            "pathology": pathology.drop("pathology"),
            "blood_test": blood_tests(patients),
            **{kind: events(patients, kind) for kind in EVENT_KINDS},
        }
    )


def publish_tables(
    store: TableStore, namespace: str, mode: str = "overwrite"
) -> list[str]:
    """Publish the exported tables to the catalog. Skip empty tables, log them as errors and return their names."""

    def try_publish(name: str) -> bool:
        try:
            publish(store[name], f"{namespace}.{name}", mode)
        except EmptyTableError as error:
            log.error("%s", error)
            return False
        return True

    names = store.names()
    return [
        name
        for name, published in zip(
            names, run_concurrently(store.spark, try_publish, names)
        )
        if not published
    ]

"""Detection queries over `endpoint_events`."""

from pyspark.sql import DataFrame, SparkSession

from hopweave.domains.endpoints import detections
from hopweave.sources.files import read_table


def endpoint_attack_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find critical resource accesses preceded by a non-admin login and an attack tool run.

    The login, tool run and access must occur on the same device, in that order. Returns one row per access, with the
    number of chains that end in it.
    """
    return detections.detect_attack_chains(
        read_table(spark, data_dir, "endpoint_events")
    )


def endpoint_lateral_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find network flows to a device that later accesses a critical resource.

    This pattern indicates lateral movement between devices. Returns one row per flow, with the number of later
    accesses and the first of them.
    """
    return detections.detect_lateral_movement(
        read_table(spark, data_dir, "endpoint_events")
    )


def endpoint_privilege_escalations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful privilege escalations by non-admin users.

    Returns one row per event with a non-null user and device.
    """
    return detections.detect_privilege_escalations(
        read_table(spark, data_dir, "endpoint_events")
    )

"""Row-level validation applied before writing."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, when

from hopweave.functions.columns import ColumnOrName, as_column


class ValidationResult(NamedTuple):
    """Each input row is either accepted or rejected. Rejected rows list the rules they violated in `failed`."""

    accepted: DataFrame
    rejected: DataFrame


def required(column: ColumnOrName) -> Column:
    """Build a rule that requires a value to be neither null nor an empty string."""
    return as_column(column).cast("string") != ""


def validate(df: DataFrame, rules: Mapping[str, Column]) -> ValidationResult:
    """Split rows into accepted and rejected using named rules. A rule that evaluates to null counts as failed."""
    failed_rules = [when(rule, None).otherwise(name) for name, rule in rules.items()]
    checked_df = df.withColumn("failed", concat_ws(",", *failed_rules))
    return ValidationResult(
        checked_df.where("failed = ''").drop("failed"), checked_df.where("failed != ''")
    )

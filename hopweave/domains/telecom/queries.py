"""Customer reports over the `telecom` folder of `csv_lines`."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from hopweave.domains.telecom import customers
from hopweave.sources.csv_exports import CsvExport
from hopweave.sources.files import TableLoader


def _tables(spark: SparkSession, data_dir: str) -> TableLoader:
    return CsvExport.read(spark, data_dir, "telecom", customers.TELECOM_TABLES).table


def telecom_churn_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each active customer's calls with churned customers.

    Customers are more likely to churn when their contacts do. One row per customer with such calls, in either direction.
    """
    return customers.summarize_churn_contacts(_tables(spark, data_dir))


def telecom_top_caller_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the support tickets of the top 5% of callers.

    Shows which issues affect the heaviest users. Phone numbers are ranked by their calls to customers; one row per
    ticket.
    """
    return customers.get_top_caller_tickets(
        _tables(spark, data_dir), share=Fraction(5, 100)
    )


def telecom_escalated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with escalated tickets who call each other or share contacts.

    Dissatisfaction tends to spread between contacts. One row per pair of customers.
    """
    return customers.find_escalated_pairs(_tables(spark, data_dir))


def telecom_family_plan_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the calls between members of each family plan.

    A plan without internal calls may not belong to a real family. One row per plan, with the number of members who
    call no other member.
    """
    return customers.summarize_family_plan_calls(_tables(spark, data_dir))

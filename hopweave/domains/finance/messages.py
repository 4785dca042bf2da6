"""The feed's 18 record types, and functions to parse them from JSON messages (`feed_offset`, `payload`)."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from hopweave.functions.columns import non_finite_to_null, sql_string_literal
from hopweave.functions.nested import with_parsed_json
from hopweave.functions.text import parse_boolean
from hopweave.functions.times import parse_iso_timestamp


@dataclass(frozen=True)
class RecordType:
    """The schema of a vertex or edge label. For edges, `source` and `target` are (vertex label, ID field) pairs."""

    label: str
    attributes: tuple[str, ...] = ()
    source: tuple[str, str] | None = None
    target: tuple[str, str] | None = None

    @property
    def key(self) -> str:
        return f"{self.label.lower()}Id"

    @property
    def is_edge(self) -> bool:
        return self.source is not None

    @property
    def fields(self) -> list[str]:
        endpoint_fields = [self.source[1], self.target[1]] if self.is_edge else []
        return [self.key, *endpoint_fields, "createTime", *self.attributes]


_ACCOUNT = ("Account", "accountId")
_COMPANY = ("Company", "companyId")
_LOAN = ("Loan", "loanId")
_PERSON = ("Person", "personId")
_ACCOUNT_ENDPOINTS = ("Account", "fromId"), ("Account", "toId")

RECORD_TYPES = {
    record_type.label: record_type
    for record_type in (
        RecordType(
            "Person",
            ("personName", "isBlocked", "gender", "birthday", "country", "city"),
        ),
        RecordType(
            "Company",
            (
                "companyName",
                "isBlocked",
                "country",
                "city",
                "business",
                "description",
                "url",
            ),
        ),
        RecordType(
            "Account",
            ("isBlocked", "accountType", "nickname", "freqLoginType", "accountLevel"),
        ),
        RecordType("Loan", ("loanAmount", "balance", "loanUsage", "interestRate")),
        RecordType("Medium", ("mediumType", "isBlocked", "riskLevel")),
        RecordType(
            "AccountTransferAccount",
            ("amount", "orderNum", "comment", "payType", "goodsType"),
            *_ACCOUNT_ENDPOINTS,
        ),
        RecordType("AccountWithdrawAccount", ("amount",), *_ACCOUNT_ENDPOINTS),
        RecordType("AccountRepayLoan", ("amount",), _ACCOUNT, _LOAN),
        RecordType("LoanDepositAccount", ("amount",), _LOAN, _ACCOUNT),
        RecordType(
            "MediumSignInAccount", ("location",), ("Medium", "mediumId"), _ACCOUNT
        ),
        RecordType("PersonOwnAccount", (), _PERSON, _ACCOUNT),
        RecordType("CompanyOwnAccount", (), _COMPANY, _ACCOUNT),
        RecordType("PersonApplyLoan", ("org",), _PERSON, _LOAN),
        RecordType("CompanyApplyLoan", ("org",), _COMPANY, _LOAN),
        RecordType(
            "PersonGuaranteePerson",
            ("relation",),
            ("Person", "fromId"),
            ("Person", "toId"),
        ),
        RecordType(
            "CompanyGuaranteeCompany",
            ("relation",),
            ("Company", "fromId"),
            ("Company", "toId"),
        ),
        RecordType(
            "PersonInvestCompany", ("ratio",), ("Person", "investorId"), _COMPANY
        ),
        RecordType(
            "CompanyInvestCompany", ("ratio",), ("Company", "investorId"), _COMPANY
        ),
    )
}
MESSAGE_FIELDS = list(
    dict.fromkeys(
        name
        for record_type in RECORD_TYPES.values()
        for name in ("label", *record_type.fields)
    )
)

_FIELD_TYPES = {
    "createTime": "timestamp",
    "birthday": "date",
    "isBlocked": "boolean",
    **dict.fromkeys(
        ["amount", "loanAmount", "balance", "interestRate", "ratio"], "double"
    ),
}


def get_field_type(name: str) -> str:
    """Return a field's Spark type, which is the same in every record type."""
    return "bigint" if name.endswith("Id") else _FIELD_TYPES.get(name, "string")


def cast_field(name: str, column: str) -> Column:
    """Cast a string `column` to the type of the named field. Invalid values become null."""
    match get_field_type(name):
        case "timestamp":
            return parse_iso_timestamp(column)
        case "boolean":
            return parse_boolean(column)
        case "double":
            return non_finite_to_null(expr(f"try_cast({column} AS double)"))
        case data_type:
            return expr(f"try_cast({column} AS {data_type})")


def classify_messages(feed: DataFrame) -> DataFrame:
    """Parse each JSON `payload` into `document`, a struct of strings, and add its `record_key` and `destination`.

    The destination is the record's label, or the dead-letter reason if the message is invalid.
    """
    labels = ", ".join(f"'{label}'" for label in RECORD_TYPES)
    destination = f"""CASE
        WHEN record_key IS NOT NULL THEN document.label
        WHEN document IS NULL THEN 'bad_json'
        WHEN document.label IN ({labels}) THEN 'no_key'
        ELSE 'unknown_label' END"""
    key = _id_by_label(
        {label: record_type.key for label, record_type in RECORD_TYPES.items()}
    )
    return (
        _parsed(feed, MESSAGE_FIELDS)
        .withColumn("record_key", key)
        .withColumn("destination", expr(destination))
    )


def read_records(
    feed: DataFrame, labels: Sequence[str], attributes: Sequence[str]
) -> DataFrame:
    """Parse records of the given labels into one schema: `feed_offset`, `label`, `id`, `src`, `dst` and attributes.

    Fields that aren't requested are skipped during parsing. At least one label must be an edge label.
    """
    record_types = [RECORD_TYPES[label] for label in labels]
    id_fields = {
        "id": {record_type.label: record_type.key for record_type in record_types},
        "src": {
            record_type.label: record_type.source[1]
            for record_type in record_types
            if record_type.is_edge
        },
        "dst": {
            record_type.label: record_type.target[1]
            for record_type in record_types
            if record_type.is_edge
        },
    }
    required_fields = [
        "label",
        *(name for fields in id_fields.values() for name in fields.values()),
        *attributes,
    ]
    columns = {
        id_column: _id_by_label(fields) for id_column, fields in id_fields.items()
    }
    columns |= {name: cast_field(name, f"document.{name}") for name in attributes}
    # Prefilter by substring, which is much cheaper than parsing. A label appears verbatim unless it is Unicode-escaped.
    substrings = [*(f'"{label}"' for label in labels), r"\u"]
    candidates = feed.where(
        " OR ".join(
            f"contains(payload, {sql_string_literal(text)})" for text in substrings
        )
    )
    messages = _parsed(candidates, required_fields).where(
        col("document.label").isin(*labels)
    )
    return (
        messages.withColumns(columns)
        .select("feed_offset", "document.label", *columns)
        .where("id IS NOT NULL")
    )


def _parsed(feed: DataFrame, fields: Iterable[str]) -> DataFrame:
    schema = ", ".join(f"{name}: string" for name in dict.fromkeys(fields))
    return with_parsed_json(feed, "payload", f"struct<{schema}>")


def _id_by_label(field_by_label: Mapping[str, str]) -> Column:
    """Extract the ID from the `document` field that `field_by_label` specifies for the record's label."""
    branches = " ".join(
        f"WHEN '{label}' THEN document.{field}"
        for label, field in field_by_label.items()
    )
    return expr(f"try_cast(CASE document.label {branches} END AS bigint)")

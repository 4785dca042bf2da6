"""Decode Avro messages in the schema registry wire format: a zero magic byte, a four-byte schema ID, the payload."""

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    conv,
    length,
    lit,
    substr,
    substring,
    to_json,
    when,
)
from pyspark.sql.avro.functions import from_avro

_HEADER_BYTES = 5


def schema_id(value_col: str) -> Column:
    """Extract the writer schema ID, or null if the message has no valid header."""
    has_header = (length(value_col) >= _HEADER_BYTES) & (
        substring(value_col, 1, 1) == lit(b"\0")
    )
    return when(
        has_header, conv(F.hex(substring(value_col, 2, 4)), 16, 10).cast("bigint")
    )


def avro_as_json(value_col: str, schemas: Mapping[int, Mapping[str, Any]]) -> Column:
    """Decode each message to a JSON string using the schema registered for its ID. Requires Spark's Avro package.

    An unknown schema ID yields null, and a payload that doesn't match its schema yields an empty object.
    """
    payload = substr(value_col, lit(_HEADER_BYTES + 1))
    decoded_cols = [
        when(
            schema_id(value_col) == id_,
            to_json(from_avro(payload, json.dumps(schema), {"mode": "PERMISSIVE"})),
        )
        for id_, schema in schemas.items()
    ]
    return coalesce(*decoded_cols)

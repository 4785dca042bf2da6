"""String cleaning, key generation and substring search."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    btrim,
    coalesce,
    concat,
    contains,
    format_string,
    get,
    instr,
    length,
    lit,
    lower,
    nullif,
    replace,
    sha2,
    substr,
    when,
)

from hopweave.functions.columns import ColumnOrName, as_column

WHITESPACE = " \t\r\n"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def trim(text: ColumnOrName) -> Column:
    """Strip leading and trailing spaces, tabs and line breaks."""
    return btrim(text, lit(WHITESPACE))


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def trim_to_null(text: ColumnOrName) -> Column:
    """Trim whitespace, returning null if the result is empty."""
    return empty_to_null(trim(text))


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def concat_key(
    separator: str, *parts: ColumnOrName, default: str | None = None
) -> Column:
    """Concatenate values into a composite key. A null part becomes `default` if given; otherwise the key is null."""
    exprs = []
    for part in parts:
        text = as_column(part).cast("string")
        exprs += [
            text if default is None else coalesce(text, lit(default)),
            lit(separator),
        ]
    return concat(*exprs[:-1])


def padded_id(prefix: str, number: ColumnOrName, width: int) -> Column:
    """Build an id from `prefix` and the number, zero-padded to at least `width` digits."""
    return format_string(f"%s%0{width}d", lit(prefix), number)


def content_hash(text: ColumnOrName) -> Column:
    """Return the SHA-256 hash as lowercase hex, treating null as an empty string."""
    return sha2(null_to_empty(text), 256)


def stable_id(*parts: ColumnOrName) -> Column:
    """Hash the values into a deterministic id. Length prefixes make the concatenation unambiguous."""
    texts = [as_column(part).cast("string") for part in parts]
    prefixed = [
        coalesce(concat_key(":", length(text), text), lit("-")) for text in texts
    ]
    return sha2(concat(*prefixed), 256)


def parse_boolean(text: ColumnOrName) -> Column:
    """Parse 'true' or 'false' (case-insensitive) as a boolean. Any other value becomes null."""
    lowered = lower(text)
    return when(lowered == "true", True).when(lowered == "false", False)


def parse_censored_number(text: ColumnOrName) -> Column:
    """Parse a measurement as a double, using the detection limit for left-censored values such as '<0.1'."""
    cleaned = trim(replace(text, lit("<")))
    return when(cleaned.rlike(DECIMAL_PATTERN), cleaned.try_cast("double"))


def substring_after(text: ColumnOrName, delimiter: str) -> Column:
    """Return the substring after the first occurrence of `delimiter`, or null if it is not found."""
    position = instr(text, delimiter)
    return when(position > 0, substr(text, position + len(delimiter)))


def offset_of(substring: ColumnOrName, text: ColumnOrName) -> Column:
    """Return the 0-based code point offset of the first match, or null if `substring` is empty or not found."""
    # Filtering a single-element array evaluates the search once; a conditional would evaluate it twice.
    matches = F.filter(
        array(F.position(empty_to_null(substring), text)), lambda position: position > 0
    )
    return get(matches, 0) - 1


def contains_ignoring_case(text: ColumnOrName, substring: str) -> Column:
    """Check whether the text contains the literal substring (case-insensitive)."""
    return contains(lower(text), lower(lit(substring)))


def find_markers(text: ColumnOrName, markers: Sequence[str]) -> Column:
    """Return the markers found in the text (case-insensitive), preserving the order of `markers`."""
    return array_compact(
        array(*[when(contains_ignoring_case(text, m), m) for m in markers])
    )

"""Times. Text without a zone is UTC here, whatever the session's time zone is."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit

from hopweave.functions.columns import ColumnOrName, as_column


def parse_iso_timestamp(text: str) -> Column:
    """Read a column of ISO text whose time of day, seconds, fraction and zone are optional; null if impossible."""
    has_zone = f"endswith({text}, 'Z') OR contains({text}, '+') OR contains(substr({text}, 11), '-')"
    zoned = f"{text} || if({has_zone}, '', 'Z')"
    # A cast takes a zone only after seconds, and would take a bare time of day as today's.
    return expr(f"""try_cast(CASE
            WHEN substr({text}, 5, 1) != '-' THEN NULL
            WHEN substr({text}, 17, 1) = ':' THEN {zoned}
            WHEN contains({text}, ':') THEN regexp_replace({zoned}, '([T ][0-9]+:[0-9]+)(?=[Z+-])', '$1:00')
            ELSE {text} || 'T00:00:00Z'
        END AS timestamp)""")


def parse_zulu_timestamp(text: str) -> Column:
    """Read a column of exactly yyyy-MM-ddTHH:mm:ssZ. Any other form and impossible times are null."""
    return expr(
        rf"try_cast(if({text} RLIKE r'^\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z', {text}, NULL) AS timestamp)"
    )


def timestamp_literal(text: str) -> Column:
    """A timestamp literal such as '2025-3-31' or '2025-03-31 23:59:59', in UTC."""
    return lit(f"{text}Z" if ":" in text else f"{text} 00:00:00Z").cast("timestamp")


def in_time_range(time: ColumnOrName, start: str, end: str) -> Column:
    """Whether the time lies from `start` inclusive to `end` exclusive."""
    time = as_column(time)
    return (time >= timestamp_literal(start)) & (time < timestamp_literal(end))


def strictly_between(time: ColumnOrName, start: str, end: str) -> Column:
    """Whether the time lies after `start` and before `end`."""
    time = as_column(time)
    return (time > timestamp_literal(start)) & (time < timestamp_literal(end))

"""Strict parsers for the input date formats.

Anything other than a valid date in exactly the expected format parses to null. Results are independent of the
session's time zone and parser policy.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_like, regexp_replace, when

_YEAR_PATTERN = "((?!0000)[0-9]{4})"
_TWO_DIGIT_PATTERN = "([0-9]{2})"


def index_timestamp(text: Column | str) -> Column:
    """Parse a yyyyMMddHHmmss timestamp from a crawl index line."""
    return _to_iso_format(
        text, _YEAR_PATTERN + _TWO_DIGIT_PATTERN * 5, "$1-$2-$3 $4:$5:$6"
    ).try_cast("timestamp_ntz")


def warc_timestamp(text: Column | str) -> Column:
    """Parse a yyyy-MM-ddTHH:mm:ssZ timestamp from a WARC-Date header."""
    pattern = f"{_YEAR_PATTERN}-{_TWO_DIGIT_PATTERN}-{_TWO_DIGIT_PATTERN}T{_TWO_DIGIT_PATTERN}:{_TWO_DIGIT_PATTERN}:{_TWO_DIGIT_PATTERN}Z"
    return _to_iso_format(text, pattern, "$1-$2-$3 $4:$5:$6").try_cast("timestamp_ntz")


def register_date(text: Column | str) -> Column:
    """Parse a dd/MM/yyyy date from the company list."""
    return _to_iso_format(
        text, f"{_TWO_DIGIT_PATTERN}/{_TWO_DIGIT_PATTERN}/{_YEAR_PATTERN}", "$3-$2-$1"
    ).try_cast("date")


def compact_date(text: Column | str) -> Column:
    """Parse a yyyyMMdd date from the bulk extract."""
    return _to_iso_format(
        text, _YEAR_PATTERN + _TWO_DIGIT_PATTERN * 2, "$1-$2-$3"
    ).try_cast("date")


def load_time(run_time: datetime) -> Column:
    """Return the run time as a UTC timestamp_ntz literal. Stamping rows with it keeps reruns deterministic."""
    if run_time.tzinfo is not None:
        run_time = run_time.astimezone(UTC).replace(tzinfo=None)
    return lit(run_time.isoformat()).cast("timestamp_ntz")


def _to_iso_format(text: Column | str, pattern: str, replacement: str) -> Column:
    anchored_pattern = rf"\A{pattern}\z"
    return when(
        regexp_like(text, lit(anchored_pattern)),
        regexp_replace(text, anchored_pattern, replacement),
    )

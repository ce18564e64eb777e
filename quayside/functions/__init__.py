"""Column expressions: parsing, geography and identifier rules."""

from quayside.functions.parsing import (
    OUTLIER_TOKEN,
    TIMESTAMP_FORMAT,
    ZERO_TOKEN,
    hours_between,
    parse_code,
    parse_decimal,
    parse_duration,
    parse_timestamp,
)
from quayside.functions.geography import region_key, state_key

__all__ = [
    "OUTLIER_TOKEN",
    "TIMESTAMP_FORMAT",
    "ZERO_TOKEN",
    "hours_between",
    "parse_code",
    "parse_decimal",
    "parse_duration",
    "parse_timestamp",
    "region_key",
    "state_key",
]

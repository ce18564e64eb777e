"""Parsers for the text cells of the port-statistics files.

Every cell of the yearly files arrives as text.  These functions turn that
text into typed columns with built-in Spark expressions only, so they stay
inside whole-stage code generation and never leave the JVM.  A cell that does
not have the expected shape becomes NULL instead of failing the job; the
input checks count such cells.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layout of the five timestamps in the files: day first, no time zone.
TIMESTAMP_FORMAT = "dd/MM/yyyy HH:mm:ss"

# Placeholder cells of the duration columns: the outlier marker means
# "no usable value" and the word for zero means 0.
OUTLIER_TOKEN = "Valor Discrepante"
ZERO_TOKEN = "Zero"

DECIMAL_TYPE = "decimal(24,8)"

_DAY_FIRST = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2}):([0-5]\d)\z"
_PLAIN_DECIMAL = r"^[+-]?\d+(\.\d+)?\z"
_LOCAL_NUMBER = r"^[+-]?(\d+|\d{1,3}(\.\d{3})+)(,\d+)?\z"
_SIGNED_DIGITS = r"^[+-]?\d+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: Column | str) -> Column:
    """Parse ``dd/MM/yyyy HH:mm:ss`` text into ``timestamp_ntz``.

    Only the exact layout with two-digit fields and a real calendar date
    parses; padding spaces, unpadded fields, ISO text, ``n/a`` and dates such
    as 31 February give NULL.  The value is built field by field, so no
    session time zone can shift it.
    """
    c = _col(c)

    # Once the layout matches, every field sits at a fixed position.
    def field(pos: int, length: int) -> Column:
        return F.substring(c, pos, length).cast("int")

    return F.when(
        c.rlike(_DAY_FIRST),
        F.try_make_timestamp_ntz(field(7, 4), field(4, 2), field(1, 2), field(12, 2), field(15, 2), field(18, 2)),
    )


def repair_timestamp(c: Column | str) -> Column:
    """Timestamps as :func:`parse_timestamp` reads them, and those with common damage.

    Surrounding spaces, one-digit days and months and ``yyyy-MM-dd HH:mm:ss`` are
    read too; impossible dates and all other text give NULL.
    """
    t = F.trim(_col(c))
    padded = F.regexp_replace(F.regexp_replace(t, r"^(\d)/", "0$1/"), r"^(\d{2})/(\d)/", "$1/0$2/")
    day_first = F.regexp_replace(padded, r"^(\d{4})-(\d{2})-(\d{2}) ", "$3/$2/$1 ")
    return parse_timestamp(day_first)


def parse_local_number(c: Column | str) -> Column:
    """A number in local notation as ``decimal(24,8)``: dots group thousands, a comma starts the decimals.

    ``1.234,5`` is 1234.5 and ``1.234`` is 1234; text that groups its digits
    otherwise is NULL.
    """
    c = _col(c)
    plain = F.translate(F.translate(c, ".", ""), ",", ".")
    return F.when(c.rlike(_LOCAL_NUMBER), plain.try_cast(DECIMAL_TYPE))


def parse_decimal(c: Column | str) -> Column:
    """Turn decimal-comma text into ``decimal(24,8)``.

    Every comma becomes a dot, then only a plain decimal number (optional
    sign, digits, optional fraction) is kept.  Thousands separators are not
    guessed: ``1.234,56`` becomes NULL.
    """
    t = F.translate(_col(c), ",", ".")
    return F.when(t.rlike(_PLAIN_DECIMAL), t.try_cast(DECIMAL_TYPE))


def parse_duration(c: Column | str) -> Column:
    """Parse a duration cell: the outlier marker is NULL, the zero word is 0."""
    c = _col(c)
    return (
        F.when(c == F.lit(OUTLIER_TOKEN), F.lit(None).cast(DECIMAL_TYPE))
        .when(c == F.lit(ZERO_TOKEN), F.lit(0).cast(DECIMAL_TYPE))
        .otherwise(parse_decimal(c))
    )


def parse_code(c: Column | str) -> Column:
    """Small integer codes: optional-sign digits become ``int``, anything else NULL."""
    c = _col(c)
    return F.when(c.rlike(_SIGNED_DIGITS), c.try_cast("int"))


def parse_id(c: Column | str) -> Column:
    """Identifier text (optional-sign digits) as ``bigint``; anything else NULL."""
    c = _col(c)
    return F.when(c.rlike(_SIGNED_DIGITS), c.try_cast("bigint"))


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Hours from ``start`` to ``end`` as a double; negative when end is earlier."""
    return seconds_between(start, end) / F.lit(3600.0)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Seconds between two ``timestamp_ntz`` as a double, whatever the session time zone."""
    return (_col(end) - _col(start)).cast("interval second").cast("decimal(24,6)").cast("double")


def floor_to(unit: str, c: Column | str) -> Column:
    """The start of the HOUR, DAY or MONTH of a ``timestamp_ntz``, without a time zone."""
    c, zero = _col(c), F.lit(0)
    day = F.lit(1) if unit == "MONTH" else F.dayofmonth(c)
    hour = F.hour(c) if unit == "HOUR" else zero
    return F.make_timestamp_ntz(F.year(c), F.month(c), day, hour, zero, zero)

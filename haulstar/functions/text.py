"""Text rules for typing landed fields.

Landed files hold every field as text. A field converts only when the whole text, ignoring
surrounding white space, is a valid literal of the target type; anything else becomes null rather
than failing the load. Every rule is a regular expression plus a built-in cast, so it runs inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Literal shapes accepted by the typing rules.
INT_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?$"
ZONE_SUFFIX_PATTERN = r"[+-][0-9]{2}:[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# White space removed around values before typing: space, tab, line feed, vertical tab, form
# feed and carriage return.
WHITE_SPACE = " \t\n\u000b\f\r"


def strip(c: Column | str) -> Column:
    """Remove white space around a value (a plain character trim, no regular expression)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def parse_trimmed_int(c: Column | str) -> Column:
    """Optional sign and digits on already-trimmed text; overflow is null."""
    s = _col(c)
    return F.when(s.rlike(INT_PATTERN), s.try_cast(T.IntegerType()))


def parse_trimmed_double(c: Column | str) -> Column:
    s = _col(c)
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast(T.DoubleType()))


def parse_trimmed_bool(c: Column | str) -> Column:
    s = F.lower(_col(c))
    return F.when(s == F.lit("true"), F.lit(True)).when(s == F.lit("false"), F.lit(False))


def parse_trimmed_date(c: Column | str) -> Column:
    s = _col(c)
    return F.when(s.rlike(DATE_PATTERN), s.try_cast(T.DateType()))


def parse_trimmed_timestamp(c: Column | str) -> Column:
    """Timestamp rule on already-trimmed text; text without an offset is read as UTC whatever
    the session time zone is."""
    s = _col(c)
    zoned = F.when(s.endswith("Z") | s.rlike(ZONE_SUFFIX_PATTERN), s).otherwise(F.concat(s, F.lit("Z")))
    return F.when(s.rlike(TIMESTAMP_PATTERN), zoned.try_cast(T.TimestampType()))


def parse_int(c: Column | str) -> Column:
    """Optional sign and digits; '12,500' and '1.5' are null; overflow is null."""
    return parse_trimmed_int(strip(c))


def parse_double(c: Column | str) -> Column:
    """A decimal number written with a dot; comma decimals and words are null."""
    return parse_trimmed_double(strip(c))


def parse_bool(c: Column | str) -> Column:
    """'true' or 'false' in any case."""
    return parse_trimmed_bool(strip(c))


def parse_date(c: Column | str) -> Column:
    """yyyy-MM-dd; impossible calendar dates are null."""
    return parse_trimmed_date(strip(c))


def parse_timestamp(c: Column | str) -> Column:
    """yyyy-MM-dd, blank or 'T', HH:mm:ss, up to six fraction digits, optional 'Z' or offset.

    Text without an offset is read as UTC whatever the session time zone is.
    """
    return parse_trimmed_timestamp(strip(c))


def shortest_number_text(c: Column | str) -> Column:
    """A double as its shortest round-trip decimal text with at least one fraction digit
    ('12.0', '9.25'); null becomes empty text."""
    return F.coalesce(_col(c).cast(T.StringType()), F.lit(""))

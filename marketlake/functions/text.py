"""Text cleaning and amount parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake.schemas import AMOUNT

# Leading or trailing white space as Python's str.strip sees it: every Unicode
# White_Space character plus the information separators U+001C to U+001F.
# Spark's trim() would only remove ASCII spaces.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"

# An amount is an optional minus sign, ASCII digits and an optional fraction.
_PLAIN_NUMBER = r"^-?[0-9]+(\.[0-9]+)?$"


def ustrip(col: Column) -> Column:
    """Strip Unicode white space (no-break spaces, tabs, newlines) at both ends."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def is_plain_number(col: Column) -> Column:
    """True when the text is an optional minus, ASCII digits and an optional fraction."""
    return col.rlike(_PLAIN_NUMBER)


def amount(text: Column) -> Column:
    """Exact decimal(38,6) amount of a fact value, or null when it is not a number."""
    stripped = ustrip(text)
    return F.when(is_plain_number(stripped), stripped.try_cast(AMOUNT))


def normalize_label(col: Column) -> Column:
    """Lower-cased label without surrounding white space: 'Banks\\u00a0' -> 'banks'."""
    return F.lower(ustrip(col))

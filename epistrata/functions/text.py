"""Unicode-aware whitespace helpers. Spark's ``trim`` only removes the ASCII space."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points with the Unicode White_Space property.
_WHITESPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace from ``text``."""
    return F.btrim(text, F.lit("".join(map(chr, _WHITESPACE_CODE_POINTS))))


def is_blank(text: Column) -> Column:
    """Check whether ``text`` is empty or whitespace-only. Return null for null input."""
    return strip(text) == ""

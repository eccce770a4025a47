"""Text cleaning."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# The code points with the Unicode White_Space property.
_WHITESPACE_CODE_POINTS = [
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
]
WHITE_SPACE = "".join(map(chr, _WHITESPACE_CODE_POINTS))


def trimmed(column: str) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's ``trim`` removes only spaces."""
    # Fast path: trimming by a character set is slow, and nearly all values start and end with visible ASCII.
    has_visible_ascii_ends = f"ascii({column}) BETWEEN 33 AND 126 AND ascii(substring({column}, -1)) BETWEEN 33 AND 126"
    return expr(
        f"IF({has_visible_ascii_ends}, {column}, btrim({column}, '{WHITE_SPACE}'))"
    )


def composite_key(*columns: str) -> Column:
    """Concatenate the columns into a ``|``-delimited string, or return null if any of them is null."""
    return expr(" || '|' || ".join(f"string({name})" for name in columns))

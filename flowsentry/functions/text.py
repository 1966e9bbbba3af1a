"""String trimming and padding."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, greatest, length, lit, rpad

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_white_space(text: Column) -> Column:
    """Strip leading and trailing whitespace. Spark's ``trim`` removes plain spaces only."""
    return btrim(text, lit(WHITE_SPACE))


def pad_right(text: Column, width: int) -> Column:
    """Right-pad a string with spaces to ``width``. Unlike ``rpad``, this never truncates."""
    return rpad(text, greatest(length(text), lit(width)), " ")

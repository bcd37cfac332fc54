"""Lenient text-to-integer parsing.

Delivered on-time records hold every number as text, with ``NA`` for missing
values, stray spaces and the odd fraction. Under ANSI mode a plain cast of such
text raises, so numbers are parsed with this expression instead: unparsable text
becomes NULL and a decimal keeps its signed integer part.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that is a plain signed integer.
PLAIN_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Text accepted as a number: optional sign, digits, optional '.' and digits.
INTEGER_PART_PATTERN = r"^[+-]?[0-9]+([.][0-9]*)?\z"
# Text with no integer digits before the point ('.5', '-.', '.'), read as zero.
FRACTION_ONLY_PATTERN = r"^[+-]?[.][0-9]*\z"
# The signed integer part of accepted text.
LEADING_INTEGER_PATTERN = r"^([+-]?[0-9]+)"


def lenient_int(col: Column | str) -> Column:
    """Parse text to a 32-bit integer, NULL when it is not a number.

    Spaces are trimmed at both ends (only spaces: a tab makes the text invalid).
    ``'12.7'`` gives 12, ``'-12.7'`` gives -12, ``'007'`` gives 7, ``'+5'`` and
    ``'5.'`` give 5, ``'.5'`` gives 0. ``'NA'``, empty text, ``'1e3'``, ``'-'``,
    ``'1.2.3'`` and integers outside the 32-bit range give NULL.

    Plain integers, the common case, are recognized by one anchored pattern and
    read by Spark's integer parser; only decimals need the extracting pattern. They
    are parsed in a lambda, as a dozen columns with all patterns in line make one
    generated method that is too long for the JVM to compile, and several times slower.
    """
    c = F.col(col) if isinstance(col, str) else col
    text = F.trim(c)
    return F.when(text.rlike(PLAIN_INTEGER_PATTERN), text.try_cast("int")).otherwise(F.transform(F.array(text), _decimal)[0])


def _decimal(text: Column) -> Column:
    integer_part = F.regexp_extract(text, LEADING_INTEGER_PATTERN, 1)
    return (
        F.when(text.rlike(INTEGER_PART_PATTERN), integer_part.try_cast("int"))
        .when(text.rlike(FRACTION_ONLY_PATTERN), F.lit(0))
        .otherwise(F.lit(None).cast("int"))
    )

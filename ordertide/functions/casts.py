"""Text-to-number casts with the lenient rule of the load, and their strict variants.

All of these are built-in column expressions (regex match plus ``try_cast``), so they run inside
whole-stage codegen and give the same answer whatever the session's ANSI setting is.

Lenient integers: surrounding white space is ignored; an optional sign, digits, and an optional
".", with digits on at least one side of it, give the number with the fraction dropped
toward zero. Anything else, or a value outside the target range, is NULL.

Lenient decimals: surrounding white space is ignored; a decimal number, optionally signed and with
an exponent, is rounded half away from zero to the target scale; NULL if the result exceeds the
target precision or the text is not a number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Sign, whole digits and an optional fraction; ".5" and "5." are allowed, "." is not.
INTEGER_TEXT = r"^\s*([+-]?)(?:(\d+)(?:\.\d*)?|\.\d+)\s*$"
# What a strict integer cast accepts: sign and digits only.
STRICT_INTEGER_TEXT = r"^\s*[+-]?\d+\s*$"
# A plain decimal number with an optional exponent.
DECIMAL_TEXT = r"^\s*[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\s*$"

# Nearly all values: they need one match instead of several.
PLAIN_INTEGER = r"^\d{1,18}\z"
PLAIN_DECIMAL = r"^\d{1,18}(?:\.\d{1,18})?\z"

ZERO_TEXT = r"^\s*[+-]?[0.]+(?:[eE][+-]?\d+)?\s*$"
# Exponents of seven digits and more, far beyond any column's precision.
TINY_TEXT = r"[eE]-0*[1-9]\d{6,}\s*$"
HUGE_TEXT = r"[eE]\+?0*[1-9]\d{6,}\s*$"


def empty_as_null(c: Column) -> Column:
    """Empty text becomes NULL; every other value, white space included, is unchanged."""
    return F.when(c != F.lit(""), c)


def lenient_integer(c: Column, dtype: T.DataType) -> Column:
    """Lenient text-to-integer cast to ``dtype`` (``LongType`` or ``IntegerType``)."""
    sign = F.regexp_extract(c, INTEGER_TEXT, 1)
    whole = F.regexp_extract(c, INTEGER_TEXT, 2)
    # A literal zero in front keeps '.5' and '-.5' readable and changes no other value.
    value = F.when(c.rlike(INTEGER_TEXT), F.concat(sign, F.lit("0"), whole).try_cast(dtype))
    return F.when(c.rlike(PLAIN_INTEGER), c.try_cast(dtype)).otherwise(value)


def lenient_decimal(c: Column, dtype: T.DecimalType) -> Column:
    """Lenient text-to-decimal cast; ``try_cast`` rounds half away from zero and checks precision.

    The pattern admits only ASCII numbers; ``try_cast`` itself ignores the surrounding white space.
    It fails on extreme exponents, and reads a zero with a large one as NULL, so these are settled first.
    """
    zero = c.rlike(ZERO_TEXT) | c.rlike(TINY_TEXT)
    value = F.when(zero, F.lit("0").cast(dtype)).when(~c.rlike(HUGE_TEXT), c.try_cast(dtype))
    return F.when(c.rlike(PLAIN_DECIMAL), c.try_cast(dtype)).otherwise(F.when(c.rlike(DECIMAL_TEXT), value))


def lenient_cast(c: Column, dtype: T.DataType) -> Column:
    """The load's cast of raw text to a typed sales column; text passes unchanged."""
    if isinstance(dtype, T.StringType):
        return empty_as_null(c)
    if isinstance(dtype, T.DecimalType):
        return lenient_decimal(empty_as_null(c), dtype)
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        return lenient_integer(empty_as_null(c), dtype)
    raise TypeError(f"no lenient cast to {dtype.simpleString()}")


def strictly_readable(c: Column, dtype: T.DataType) -> Column:
    """True where non-empty text reads exactly under the strict rule, NULL for empty or NULL text."""
    text = empty_as_null(c)
    if isinstance(dtype, T.StringType):
        return F.when(text.isNotNull(), F.lit(True))
    value = lenient_cast(c, dtype)
    if isinstance(dtype, T.DecimalType):
        return F.when(text.isNotNull(), value.isNotNull())
    return F.when(text.isNotNull(), text.rlike(STRICT_INTEGER_TEXT) & value.isNotNull())


def strict_cast(c: Column, dtype: T.DataType, label: str) -> Column:
    """Like ``lenient_cast`` but fails the job on a non-empty value the strict rule cannot read."""
    value = lenient_cast(c, dtype)
    if isinstance(dtype, T.StringType):
        return value
    unreadable = strictly_readable(c, dtype) == F.lit(False)
    message = F.concat(F.lit(f"unreadable {label} for {dtype.simpleString()}: '"), c, F.lit("'"))
    return F.when(unreadable, F.raise_error(message)).otherwise(value)


def unreadable(c: Column, dtype: T.DataType) -> Column:
    """True where the text is non-empty and the lenient cast still gives NULL (never for text)."""
    if isinstance(dtype, T.StringType):
        return F.lit(False)
    return F.coalesce(empty_as_null(c).isNotNull() & lenient_cast(c, dtype).isNull(), F.lit(False))

"""Column expressions that turn broker payload text into typed values.

Everything here is a built-in Spark expression, so parsing stays inside
whole-stage code generation and never calls into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space stripped around payload fields: space, tab, CR and LF.
ASCII_WHITE_SPACE = " \t\r\n"

# Payload time: a minute-precision wall-clock time.
PAYLOAD_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}$"

# A reading: optional minus, ASCII digits, optionally a point and digits.
READING_NUMBER_SHAPE = r"^-?[0-9]+(\.[0-9]+)?$"

# A number as a JVM prints a double, optionally with an exponent.
JVM_NUMBER_SHAPE = r"^-{0,2}[0-9]+(\.[0-9]+)?([eE]-?[0-9]+)?$"

READING_DECIMAL = "decimal(18,2)"


def strip_ascii(col: Column) -> Column:
    """Remove ASCII white space from both ends of a string."""
    return F.btrim(col, F.lit(ASCII_WHITE_SPACE))


def has_pipe(payload: Column) -> Column:
    return F.instr(payload, "|") > 0


def first_field(payload: Column) -> Column:
    """Stripped text before the first pipe (the whole text when there is none)."""
    return strip_ascii(F.substring_index(payload, "|", 1))


def second_field(payload: Column) -> Column:
    """Stripped text between the first and second pipe; null when there is no pipe."""
    return F.when(
        has_pipe(payload),
        strip_ascii(F.substring_index(F.substring_index(payload, "|", 2), "|", -1)),
    )


def payload_time(text: Column) -> Column:
    """Parse stripped text as ``yyyy-MM-dd HH:mm`` exactly; null for anything else.

    Impossible dates such as ``2024-02-30`` and hour 24 give null too.
    """
    # Text of this shape is a timestamp as casts read it, which is faster than a format.
    return F.when(
        (F.length(text) == 16) & text.rlike(PAYLOAD_TIME_SHAPE), text.try_cast("timestamp")
    )


def reading_value(text: Column) -> Column:
    """Parse stripped text as ``decimal(18,2)``, rounding half away from zero.

    Null unless the text is an optional minus, digits and an optional fraction that
    fits the type.
    """
    return F.when(
        text.rlike(READING_NUMBER_SHAPE),
        text.try_cast(READING_DECIMAL),
    )


def jvm_double(text: Column) -> Column:
    """Parse a number printed by a JVM, where ``--x`` means ``x``.

    A doubled minus comes from negating a negative number textually. Returns
    null for anything else, including NaN, Infinity and overflow.
    """
    text = strip_ascii(text)
    unnegated = F.when(text.startswith("--"), F.substring(text, 3, 1 << 30)).otherwise(text)
    number = F.when(text.rlike(JVM_NUMBER_SHAPE), unnegated.try_cast("double"))
    return F.when(~F.isnan(number) & (F.abs(number) != F.lit(float("inf"))), number)


def plain_decimal_text(value: Column, places: int = 2) -> Column:
    """Print a number as a plain decimal with a fixed number of places.

    Rounds half away from zero, never uses an exponent, and prints a minus
    only for negative results (so zero is ``0.00``).
    """
    rounded = F.round(value.cast("decimal(38,10)"), places).cast(f"decimal(38,{places})")
    return rounded.cast("string")

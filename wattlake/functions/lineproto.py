"""Line protocol: ``measurement,tag=v[,tag=v] value=<number> <epoch ms>``.

Building and splitting lines are built-in string expressions, so exports and
store audits run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.functions.parsing import plain_decimal_text

RAW = "raw"
AGGREGATED = "aggregated"

# Measurement, the tags location (required) and site (optional) in any order, number, epoch milliseconds.
LINE_SHAPE = (
    r"^[^,= ]+(?:,location=[^,= ]+(?:,site=[^,= ]+)?|,site=[^,= ]+,location=[^,= ]+)"
    r" value=-?[0-9]+(?:\.[0-9]+)?(?:[eE]-?[0-9]+)? [0-9]+\z"
)


def point_line(measurement: Column, location: Column, site: Column, value: Column, time_ms: Column) -> Column:
    """One line; the value is printed as a plain decimal with two places."""
    return F.concat(
        measurement,
        F.lit(",location="),
        location,
        F.lit(",site="),
        site,
        F.lit(" value="),
        plain_decimal_text(value),
        F.lit(" "),
        time_ms.cast("string"),
    )


def _tag(line: Column, name: str) -> Column:
    """A tag's value in a well-formed line, or null if the line lacks the tag."""
    start = f",{name}="
    value = F.substring_index(F.substring_index(F.substring_index(line, " ", 1), start, -1), ",", 1)
    return F.when(F.contains(line, F.lit(start)), value)


def split_lines(writes: DataFrame, line: str = "line") -> DataFrame:
    """``writes`` with each line's measurement, location, site, time and value in its place.

    They are null for a broken line; ``site`` is also null when the tag is absent. The
    pattern is matched once per line. A line that fits it is then cut at its separators.
    """
    others = [c for c in writes.columns if c != line]
    own = F.col("_line")
    matched = writes.select(*others, F.when(F.col(line).rlike(LINE_SHAPE), F.col(line)).alias("_line"))
    number = F.substring_index(F.substring_index(own, " value=", -1), " ", 1).try_cast("double")
    numbered = matched.select(
        *others,
        "_line",
        F.when(F.abs(number) != F.lit(float("inf")), number).alias("value"),
        F.substring_index(own, " ", -1).try_cast("long").alias("time_ms"),
    )
    good = F.col("value").isNotNull() & F.col("time_ms").isNotNull()
    return numbered.select(
        *others,
        F.when(good, F.substring_index(own, ",", 1)).alias("measurement"),
        F.when(good, _tag(own, "location")).alias("location"),
        F.when(good, _tag(own, "site")).alias("site"),
        F.when(good, F.col("time_ms")).alias("time_ms"),
        F.when(good, F.col("value")).alias("value"),
    )

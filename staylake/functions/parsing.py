"""Strict conversion of CSV text to typed values.

Spark's casts accept formats that feeds are not allowed to send (`2024` as a date, `1e3` as a number,
time zone offsets), so the format is validated before casting.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

CONVERTED_TYPES = ("bigint", "boolean", "date", "timestamp_ntz")

# Accepted formats for each type.
NUMBER_PATTERN = r"[+-]?[0-9]+(\.[0-9]+)?"
TRUE = r"(?i)true|t|yes|y|on|1"
FALSE_PATTERN = r"(?i)false|f|no|n|off|0"
DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIMESTAMP = DATE + r"([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?"


def full_match(text: Column, pattern: str) -> Column:
    """Return whether the entire text matches the pattern. `.` matches any character except a line feed."""
    return text.rlike(rf"(?d)\A(?:{pattern})\z")


def nullify(text: Column, null_values: Sequence[str]) -> Column:
    """Replace any value in `null_values` with null."""
    return F.when(~text.isin(*null_values), text)


def parse(text: Column, data_type: str) -> Column:
    """Parse the text as the Spark type `data_type`, returning null for invalid values.

    Numbers are parsed as integers: decimals are rounded half away from zero, and the result must fit in 64 bits.
    """
    match data_type:
        case "string":
            return text
        case "bigint":
            rounded = F.when(
                text.contains("."), text.try_cast("decimal(38,0)").try_cast(data_type)
            )
            return F.when(
                full_match(text, NUMBER_PATTERN),
                rounded.otherwise(text.try_cast(data_type)),
            )
        case "boolean":
            return F.when(full_match(text, TRUE), True).when(
                full_match(text, FALSE_PATTERN), False
            )
        case "date":
            return F.when(full_match(text, DATE), text.try_cast(data_type))
        case "timestamp_ntz":
            return F.when(full_match(text, TIMESTAMP), text.try_cast(data_type))
    raise ValueError(f"No CSV spelling is defined for type {data_type}.")

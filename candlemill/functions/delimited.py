"""Parsing for unquoted CSV text stored in a column, where each value has its own header line."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_header(body: Column) -> Column:
    """Return the trimmed field names from the first line."""
    first_line = F.rtrim(F.substring_index(body, "\n", 1), F.lit("\r"))
    return F.transform(split_fields(first_line), lambda name: F.trim(name))


def split_lines(body: Column) -> Column:
    """Split text into lines on LF or CRLF, including the header line."""
    return F.split(
        F.replace(F.rtrim(body, F.lit("\r")), F.lit("\r\n"), F.lit("\n")), "\n"
    )


def split_fields(line: Column) -> Column:
    """Split a line into fields on commas."""
    return F.split(line, ",")


def index_of(names: Column, name: str) -> Column:
    """Return the zero-based index of the first field with this name, or null if there is none."""
    return (F.nullif(F.array_position(names, name), F.lit(0)) - 1).cast("int")

"""JSON held as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MARKER = "~end~"


def is_one_json_value(text: Column) -> Column:
    """Whether ``text`` is exactly one strict JSON value.

    Spark's reader accepts single quotes and ignores what follows a complete
    value.  So the text is read as the first of two elements, of which the second
    is a marker: anything missing or left over breaks the array or moves the marker."""
    marked = F.from_json(F.concat(F.lit("["), text, F.lit(f',"{MARKER}"]')), "array<string>",
                         {"allowSingleQuotes": "false"})
    return F.coalesce((F.size(marked) == 2) & (F.get(marked, F.lit(1)) == MARKER), F.lit(False))


def top_level_equals(text: Column, key: str, value: str) -> Column:
    """True when the JSON object in ``text`` has top-level ``key`` equal to
    ``value`` as a JSON string or as the bare number with that text.

    ``get_json_object`` yields the scalar's text for both ``101`` and
    ``"101"``, and NULL for nested keys and NULL or empty input.  It reads
    some malformed input too, so the text must also be strict JSON."""
    found = F.coalesce(F.get_json_object(text, f"$.{key}") == F.lit(value), F.lit(False))
    return F.when(found, is_one_json_value(text)).otherwise(F.lit(False))

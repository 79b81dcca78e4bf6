"""Number and token text shared by the LibSVM readers and writers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number as LibSVM files write labels and values: optional
# sign, digits with an optional point (or a leading point), optional exponent.
DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
# A feature token: a base-10 integer index, a colon and a decimal value.
TOKEN_PATTERN = r"[+-]?[0-9]+:" + DECIMAL_PATTERN
# A data line after its label: feature tokens separated by spaces or tabs.
# Each token is matched atomically and the repetition possessively, so a bad
# token fails in time linear in the line length.
FEATURES_PATTERN = rf"(?:[ \t]+(?>{TOKEN_PATTERN}))*+"


def number_text(col: Column) -> Column:
    """Shortest text that reads back to the same double (lower-case exponent)."""
    return F.lower(col.cast("string"))

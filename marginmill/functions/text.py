"""String expressions for codes and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode whitespace; Spark's built-in trim removes only U+0020. The lookbehind keeps matching
# linear on strings with long runs of whitespace.
_PADDING_PATTERN = r"(?U)^\s+|(?<!\s)\s+\z"

# Report labels for total rows and unclassified goods.
TOTAL = "TOTAL"
ALL_TYPES = "ALL"
UNCLASSIFIED = "ETC"


def trim_whitespace(column: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.regexp_replace(column, _PADDING_PATTERN, "")

"""Numbers that sheets hold as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Digits, plain or in groups of three set apart by dots, with decimals after a comma.
COMMA_FORM = r"^-?([0-9]+|[1-9][0-9]{0,2}(\.[0-9]{3})+)(,[0-9]+)?$"
# Digits with decimals after a dot.
DOT_FORM = r"^-?[0-9]+\.[0-9]+$"


def number_from_text(text: Column) -> Column:
    """The number a text writes, such as '15.204,5' or '15204.5'; NULL for anything else.

    White space around it, non-breaking too, is ignored.  '1.234' reads as 1234.
    """
    bare = F.regexp_replace(text, r"(?U)^\s+|\s+$", "")
    return (F.when(bare.rlike(COMMA_FORM), F.translate(bare, ",.", ".").cast("double"))
            .when(bare.rlike(DOT_FORM), bare.cast("double")))

"""Text column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_cell_text(col) -> Column:
    """Collapse XML white space (space, tab, CR, LF) and trim, turn any
    leftover tag into a space, then delete no-break spaces, in that order;
    the JVM-side twin of ``operators.markup.clean_cell_text``."""
    c = col if isinstance(col, Column) else F.col(col)
    collapsed = F.regexp_replace(F.regexp_replace(c, "[ \t\r\n]+", " "), "^ | $", "")
    untagged = F.regexp_replace(collapsed, "<.*?>", " ")
    return F.regexp_replace(untagged, "\u00a0", "")

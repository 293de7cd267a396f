"""Product-type indicators in the fixed order H, L, M.

Plain comparisons, not an indexer: an unknown or NULL type gives three
zeros instead of a fourth category, and case and white space matter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from millsense.schema import TYPE, TYPE_INDICATORS, TYPE_LEVELS


def type_indicator_columns(type_col: Column | None = None) -> dict[str, Column]:
    """type_h, type_l and type_m as doubles: 1.0 for an exact level, else 0.0."""
    t = F.col(TYPE) if type_col is None else type_col
    return {
        name: F.coalesce((t == F.lit(level)).cast("double"), F.lit(0.0))
        for name, level in zip(TYPE_INDICATORS, TYPE_LEVELS)
    }

"""Small DataFrame helpers shared by operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def computed_once(df: DataFrame, columns: list) -> DataFrame:
    """Select ``columns`` through a one-row ``inline`` so they are evaluated once.

    A filter on a projected column is normally pushed below the projection with
    the column's expression substituted into it; for large parsing expressions
    that repeats the parse in every condition and can exceed the generated-code
    size limit. Generator output cannot be substituted, so filters stay above it.
    """
    return df.select(F.inline(F.array(F.struct(*columns))))

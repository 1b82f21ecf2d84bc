"""Presentation of job results: published numbers carry six decimals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

DECIMALS = 6


def present(df: DataFrame, decimals: int = DECIMALS) -> DataFrame:
    """Round every double column to ``decimals`` places (and turn -0.0 into 0.0)."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, DoubleType):
            cols.append((F.round(F.col(field.name), decimals) + F.lit(0.0)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)

"""Column profiles of a table whose types were found from its data."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _kind(data_type: T.DataType) -> str:
    if isinstance(data_type, T.IntegralType):
        return "integer"
    if isinstance(data_type, T.DecimalType):
        return "decimal" if data_type.scale else "integer"
    return "decimal" if isinstance(data_type, T.NumericType) else "text"


def profile_columns(df: DataFrame) -> DataFrame:
    """Kind, number of values, extremes, mean and sample deviation of every column.

    The kind is ``integer``, ``decimal`` or ``text``.  NaN and infinite values
    count as values but not in the statistics, which are null for text.  One
    aggregation covers all columns.
    """
    profiles = []
    for field in df.schema:
        value, kind = F.col("`" + field.name.replace("`", "``") + "`"), _kind(field.dataType)
        number = F.lit(None).cast("double") if kind == "text" else value.cast("double")
        finite = F.when(~F.isnan(number) & (F.abs(number) != math.inf), number)
        profiles.append(F.struct(
            F.lit(field.name).alias("column_name"), F.lit(kind).alias("data_type"),
            F.count(value).alias("row_count"), F.min(finite).alias("min_value"),
            F.max(finite).alias("max_value"), F.avg(finite).alias("mean_value"),
            F.stddev_samp(finite).alias("stddev_value")))
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))

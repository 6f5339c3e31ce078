"""Joins against caller-supplied lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def apply_aliases(df: DataFrame, aliases: DataFrame | None, column: str = "player_name") -> DataFrame:
    """Replace values of ``column`` that equal an ``alias`` by that alias's ``player_name``.

    ``aliases`` has unique ``alias`` values, so the left join never multiplies rows.
    Spark broadcasts the lookup while its size allows.
    """
    if aliases is None:
        return df
    lookup = aliases.select(
        F.col("alias").alias("_alias"), F.col("player_name").alias("_alias_target")
    ).dropDuplicates(["_alias"])
    joined = df.join(lookup, df[column] == lookup["_alias"], "left")
    return joined.withColumn(column, F.coalesce(F.col("_alias_target"), F.col(column))).drop(
        "_alias", "_alias_target"
    )

"""Per-key running aggregates that tolerate heavily skewed keys."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Aggregates = Mapping[str, Callable[[str], Column]]


def exclusive_prefix_aggregates(
    df: DataFrame, key_col: str, position_col: str, aggregates: Aggregates, span: int
) -> DataFrame:
    """Return each key and position with aggregates over that key's earlier positions, or null if there are none.

    ``df`` must be unique by key and position, and positions must be non-null integers. ``aggregates`` maps
    columns to functions that can merge their own partial results, such as ``sum`` and ``max``. Each key is
    split into buckets of ``span`` positions. Only the bucket totals are scanned per key, and each bucket is
    then scanned from a seed row holding the total of the preceding buckets.
    """
    df = df.select(
        key_col,
        position_col,
        *aggregates,
        F.expr(f"`{position_col}` div {span}").alias("stretch"),
    )
    bucket_totals = df.groupBy(key_col, "stretch").agg(
        *(agg_fn(name).alias(name) for name, agg_fn in aggregates.items())
    )
    seeds = _exclusive_scan(bucket_totals, [key_col], "stretch", aggregates)
    seeded = df.unionByName(seeds, allowMissingColumns=True)
    scanned = _exclusive_scan(seeded, [key_col, "stretch"], position_col, aggregates)
    return scanned.filter(F.col(position_col).isNotNull()).drop("stretch")


def _exclusive_scan(
    df: DataFrame, keys: list[str], order_col: str, aggregates: Aggregates
) -> DataFrame:
    window = (
        Window.partitionBy(*keys)
        .orderBy(F.asc_nulls_first(order_col))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return df.withColumns(
        {name: agg_fn(name).over(window) for name, agg_fn in aggregates.items()}
    )

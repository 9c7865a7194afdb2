"""Keyed upsert in DataFrame form."""

from pyspark.sql import DataFrame


def upsert(target: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Target rows whose key is not updated, plus every update row.

    New keys are inserted, existing keys take all of the update's columns, and other rows are
    kept. Applying the same updates twice gives the same result.
    """
    kept = target.join(updates.select(*keys), keys, "left_anti").select(*target.columns)
    return kept.unionByName(updates.select(*target.columns))

"""Purchase clean-up and per-purchase facts."""

from __future__ import annotations

from pyspark.sql import DataFrame


def dedup_purchases(purchases: DataFrame) -> DataFrame:
    """One row per ``purchase_id``; rows sharing an id are redelivered copies.

    The shuffle is keyed on the purchase id, which is spread evenly even when
    one player holds a large share of all purchases.
    """
    return purchases.dropDuplicates(["purchase_id"])

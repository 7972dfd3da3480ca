"""Input tables read as file streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from winback.schemas import INPUTS


def stream_path(root: str, name: str) -> str:
    """A glob that matches the table whether it is one Parquet file or a folder of files."""
    return f"{root.rstrip('/')}/{{{name}.parquet}}"


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of an input table with its declared schema."""
    reader = spark.readStream.schema(INPUTS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(root, name))

"""Intermediate tables that later steps read several times."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from winback.plans.store import brief_shuffles, shared_folder


def new_folder(spark: SparkSession, label: str) -> str:
    """A path of its own in the cluster's shared folder."""
    return f"{shared_folder(spark)}/winback-llm/{label}-{uuid.uuid4().hex}"


_working: list[list[str]] = []


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[None]:
    """Tables stored inside, but for lasting ones, are deleted at the end; what reads them has to be done by then."""
    _working.append([])
    try:
        yield
    finally:
        for folder in _working.pop():
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def stored(df: DataFrame, label: str, lasting: bool = False) -> DataFrame:
    """Write ``df`` as Parquet into the cluster's shared folder and read it back.

    Cuts the lineage, so a lost executor costs no earlier step, and gives the planner the true
    size of what follows.  Outside ``working_tables``, files stay until the shared folder is emptied.
    """
    path = new_folder(df.sparkSession, label)
    if _working and not lasting:
        _working[-1].append(path)
    with brief_shuffles(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""Builders of small DataFrames with the input schemas, for hand-made test rows."""

from datetime import date, datetime

from winback.schemas import INPUTS, RETURN_LAYOUT


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def d(text: str) -> date:
    return date.fromisoformat(text)


def table(spark, name, rows):
    return spark.createDataFrame(rows, INPUTS[name])


def returns(spark, rows):
    return spark.createDataFrame(rows, RETURN_LAYOUT)

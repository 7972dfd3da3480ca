"""Readers for the lifecycle input tables."""

from winback.sources.tables import INPUT_TABLES, DeliveredInputs, Inputs, read_table

__all__ = ["INPUT_TABLES", "DeliveredInputs", "Inputs", "read_table"]

"""Wiring of operators into stages, and the jobs that write tables."""

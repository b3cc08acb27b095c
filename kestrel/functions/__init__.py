"""Column expressions shared by the jobs."""

from kestrel.functions.columns import decimal_number, seeded_uniform, whole_number

__all__ = ["decimal_number", "seeded_uniform", "whole_number"]

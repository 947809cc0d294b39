"""Column-level cleaning functions: text, numbers and times.

Each function maps Columns to a Column built from Spark built-ins, so it stays
inside whole-stage code generation and never raises under ANSI mode.
"""

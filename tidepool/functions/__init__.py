"""Column expressions for time, position, numbers and text.

Each function maps columns to a column and compiles to native Spark
expressions, so it stays inside whole-stage code generation.
"""

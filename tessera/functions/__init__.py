"""Column expressions shared by the jobs: text parsing, geometry and grid cells.

All of them are built from ``pyspark.sql.functions``, so they run inside
whole-stage code generation with no Python in the hot path.
"""

"""End-to-end jobs: each reads the raw tables of a data folder, runs the
operators, writes what the job must write, and returns its result DataFrame.

Every job takes ``(spark, tables_dir)`` plus keyword parameters with the
documented defaults; outputs go to ``output_dir`` or, when omitted, to a fresh
folder under the shared checkpoint root.
"""

"""Standalone plans: each takes a SparkSession and a directory of extracts, and returns a DataFrame.

A plan runs one model, report or job directly from the extracts and needs no existing warehouse.
Any output is written to a new directory under ``spark.checkpoint.dir``.
"""

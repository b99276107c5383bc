"""Batch jobs, one package per subject area. Each has a `queries` module of functions taking (spark, data_dir)."""

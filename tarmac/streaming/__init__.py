"""Structured Streaming versions of the flight jobs.

Records are cleaned, transformed and scored as delivery files arrive. Outputs are
Parquet file sinks, whose commit log makes each micro-batch land exactly once,
and every query keeps its progress in a checkpoint folder, so a stopped job
resumes where it left off without losing or repeating rows.
"""

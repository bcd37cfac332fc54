"""The flight-delay job assembled from the operators, and its named jobs.

Each ``*_jobs`` module holds functions of ``(spark, data_dir)`` that read the
tables under ``data_dir`` and return one result DataFrame.
"""

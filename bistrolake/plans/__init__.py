"""Batch jobs, organised by subject area.

Each module contains transformations, which take and return DataFrames, and jobs, which take
``(spark, data_dir)``. A job that writes tables also takes ``output_dir``. The ``sql`` folder contains plain SQL
implementations of most jobs, and the tests compare the two.
"""

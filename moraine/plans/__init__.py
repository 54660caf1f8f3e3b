"""Batch jobs.

A job is a function that takes ``(spark, data_dir)`` and returns its result. Jobs that write tables also take
``output_dir``; see :class:`moraine.sources.lakehouse.Lakehouse` for how the two directories work together.
"""

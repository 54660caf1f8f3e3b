"""Structured Streaming jobs.

Each job consumes the landing files, updates its tables in every micro-batch, and returns its main table when
the stream terminates. When restarted with the same ``output_dir``, it resumes where it stopped.

These jobs accept arbitrarily late events, so watermarks cannot be used to evict state. Unbounded state is
therefore kept in Parquet tables instead of a state store, and committed atomically with each batch's results.
"""

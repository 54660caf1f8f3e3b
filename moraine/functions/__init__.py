"""Row-level expressions that use only Spark built-in functions, so they run inside the JVM.

``json_values`` and ``values`` take and return SQL strings, because the catalog's Silver view must use exactly the
same expressions as the jobs. The other modules take and return columns.
"""

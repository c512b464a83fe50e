"""Named analyses and jobs, each callable as ``fn(spark, folder)``.

``folder`` holds the input tables as ``<name>.parquet``.  The DataFrame-level
functions they are built from live in ``postlens.operators``.
"""

"""Jobs, organized by domain.

A job is a function of ``(spark, data_dir)`` that reads input tables, processes them and returns
a DataFrame. Jobs that persist data also take ``work_dir``, a dedicated directory for output and
checkpoints, and streaming jobs take a ``schedule``. A job's transformations and handlers are
defined alongside it and work on any DataFrame with the required columns.
"""

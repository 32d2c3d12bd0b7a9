"""Named jobs over a telemetry folder.

Each function takes ``(spark, root)``, where ``root`` holds one Parquet
dataset per table, and returns the job's result DataFrame.  The jobs bind
the operators of :mod:`fleetscope.operators` to the tables with their
default parameters; writers that persist results live beside them.
"""

"""fleetscope: database-fleet telemetry analytics on Spark.

Monitoring snapshots, message logs, audit trails and alarm feeds collected
from many database server instances are turned into lock and session
analysis, top-N activity reports, storage accounting, health checks, alert
life cycles, availability figures and column statistics.  Every operator
takes and returns Spark DataFrames; the jobs in :mod:`fleetscope.plans`
bind them to a folder of Parquet tables.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]

"""Jobs over the audit trail: typed records, incremental loading and activity counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetscope.session import new_work_dir
from fleetscope.sources import audit
from fleetscope.sources.tables import read_table


def audit_record_normalize(spark: SparkSession, root: str) -> DataFrame:
    return audit.normalize(read_table(spark, root, "audit_trail"))


def audit_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    return audit.activity_summary(audit_record_normalize(spark, root))


def audit_incremental_load(spark: SparkSession, root: str, dest: str | None = None,
                           max_files: int | None = None) -> DataFrame:
    """Load the closed audit files not loaded yet into ``dest`` and return the loaded table."""
    dest = dest or new_work_dir(spark, "audit")
    audit.incremental_load(spark, read_table(spark, root, "audit_trail"), dest, max_files)
    return audit.read_loaded(spark, dest)

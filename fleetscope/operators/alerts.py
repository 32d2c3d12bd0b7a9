"""Alert life cycles over monitoring runs, as window steps instead of in-place updates.

Findings are ordered per ``(instance_id, object)`` by run; each run yields an
action (``NONE``, ``OPEN``, ``REMIND``, ``HOLD``, ``CHANGE``, ``ESCALATE``,
``CLEAR``), the alert color after the step, its severity and whether to
notify.  An alert is open exactly while the object's latest finding is a
breach, so the stored state before a run is the previous finding of the same
object; policies then reduce to ``lag``, running ``last``/``max`` and episode
numbering.  Windows are keyed by ``(instance_id, object)``: one object's runs,
a small group however large the fleet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.columns import color_severity

KEY = ["instance_id", "object"]
NOTIFY = ("OPEN", "REMIND", "CHANGE", "ESCALATE", "CLEAR")


def run_numbers(runs: DataFrame) -> DataFrame:
    """``(instance_id, snapshot_ts, run)``: each instance's runs numbered from 1 in time order."""
    w = Window.partitionBy("instance_id").orderBy("snapshot_ts")
    return runs.select("instance_id", "snapshot_ts").distinct().withColumn("run", F.row_number().over(w))


OUT_COLUMNS = ["instance_id", "object", "snapshot_ts", "action", "color", "severity", "notify"]


def _out(df: DataFrame, action: F.Column, color: F.Column, notify: F.Column | None = None,
         extra: tuple[str, ...] = ()) -> DataFrame:
    notify = F.col("action").isin(*NOTIFY) if notify is None else notify
    return (df.withColumn("action", action).withColumn("color", color)
            .withColumn("severity", color_severity(F.col("color")))
            .withColumn("notify", notify)
            .select(*OUT_COLUMNS, *extra))


def level_alerts(findings: DataFrame, runs: DataFrame, num_alarms: int = 3,
                 seed: DataFrame | None = None) -> DataFrame:
    """The alert follows the measured color, with at most ``num_alarms`` notifications per color.

    ``seed`` (``instance_id, object, seed_color, seed_anchor``) is the stored
    state before the first finding of each object, for incremental runs.
    """
    f = findings.select(*KEY, "snapshot_ts", "color").join(run_numbers(runs), ["instance_id", "snapshot_ts"])
    if seed is not None:
        f = f.join(seed, KEY, "left")
    else:
        f = f.withColumn("seed_color", F.lit(None).cast("string")).withColumn("seed_anchor", F.lit(None).cast("int"))
    w = Window.partitionBy(*KEY).orderBy("run")
    f = f.withColumn("_rn", F.row_number().over(w))
    prev = F.when(F.col("_rn") == 1, F.col("seed_color")).otherwise(F.lag("color").over(w))
    f = f.withColumn("prev_color", prev)
    changed = F.col("color").isNotNull() & (F.col("prev_color").isNull() | (F.col("color") != F.col("prev_color")))
    f = f.withColumn("_chg", F.when(changed, F.col("run")))
    f = f.withColumn("anchor", F.coalesce(
        F.last("_chg", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)), F.col("seed_anchor")))
    remind = F.lit(True) if num_alarms == 0 else F.col("run") < F.col("anchor") + num_alarms
    action = (F.when(F.col("color").isNull() & F.col("prev_color").isNull(), "NONE")
              .when(F.col("color").isNull(), "CLEAR")
              .when(F.col("prev_color").isNull(), "OPEN")
              .when(F.col("color") != F.col("prev_color"), "CHANGE")
              .when(remind, "REMIND").otherwise("HOLD"))
    color = F.when(F.col("color").isNull(), F.col("prev_color")).otherwise(F.col("color"))
    return _out(f, action, color, extra=("run", "anchor"))


def escalating_alerts(findings: DataFrame, runs: DataFrame, num_alarms: int = 3, escalate_after: int = 5) -> DataFrame:
    """Breaches open YELLOW and turn RED once a breach lasts ``escalate_after`` more runs."""
    f = findings.select(*KEY, "snapshot_ts", "breach").join(run_numbers(runs), ["instance_id", "snapshot_ts"])
    w = Window.partitionBy(*KEY).orderBy("run")
    f = f.withColumn("prev_breach", F.coalesce(F.lag("breach").over(w), F.lit(False)))
    start = F.col("breach") & ~F.col("prev_breach")
    f = f.withColumn("episode", F.sum(F.when(start, 1).otherwise(0)).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    we = Window.partitionBy(*KEY, "episode")
    f = f.withColumn("opened", F.min(F.when(F.col("breach"), F.col("run"))).over(we))
    esc_at = F.min(F.when(F.col("breach") & (F.col("run") >= F.col("opened") + escalate_after), F.col("run"))).over(we)
    f = f.withColumn("esc", esc_at if escalate_after else F.lit(None).cast("int"))
    escalated = F.col("esc").isNotNull() & (F.col("run") >= F.col("esc"))
    anchor = F.when(escalated, F.col("esc")).otherwise(F.col("opened"))
    remind = F.lit(True) if num_alarms == 0 else F.col("run") < anchor + num_alarms
    action = (F.when(~F.col("breach") & ~F.col("prev_breach"), "NONE")
              .when(~F.col("breach"), "CLEAR")
              .when(start, "OPEN")
              .when(F.col("run") == F.col("esc"), "ESCALATE")
              .when(remind, "REMIND").otherwise("HOLD"))
    stored = F.lag(F.when(F.col("breach"), F.when(escalated, "RED").otherwise("YELLOW"))).over(w)
    color = (F.when(F.col("breach"), F.when(escalated, "RED").otherwise("YELLOW"))
             .when(F.col("prev_breach"), stored))
    return _out(f, action, color)


def latched_alerts(findings: DataFrame, runs: DataFrame) -> DataFrame:
    """The alert color only rises within an episode; no reminders; clearing is silent."""
    f = findings.select(*KEY, "snapshot_ts", "color").join(run_numbers(runs), ["instance_id", "snapshot_ts"])
    w = Window.partitionBy(*KEY).orderBy("run")
    breach = F.col("color").isNotNull()
    f = f.withColumn("_b", breach).withColumn("prev_b", F.coalesce(F.lag("_b").over(w), F.lit(False)))
    start = F.col("_b") & ~F.col("prev_b")
    f = f.withColumn("episode", F.sum(F.when(start, 1).otherwise(0)).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    f = f.withColumn("_rank", F.when(F.col("color") == "RED", 2).when(F.col("color") == "YELLOW", 1).otherwise(0))
    wr = Window.partitionBy(*KEY, "episode").orderBy("run")
    f = f.withColumn("_max", F.max("_rank").over(wr.rowsBetween(Window.unboundedPreceding, 0)))
    f = f.withColumn("_prev_max", F.lag("_max").over(w))
    max_color = F.when(F.col("_max") == 2, "RED").when(F.col("_max") == 1, "YELLOW")
    prev_color = F.when(F.col("_prev_max") == 2, "RED").when(F.col("_prev_max") == 1, "YELLOW")
    action = (F.when(~F.col("_b") & ~F.col("prev_b"), "NONE")
              .when(~F.col("_b"), "CLEAR")
              .when(start, "OPEN")
              .when((F.col("_max") == 2) & (F.col("_prev_max") == 1), "ESCALATE")
              .otherwise("HOLD"))
    color = F.when(F.col("_b"), max_color).when(F.col("prev_b"), prev_color)
    return _out(f, action, color, F.col("action").isin("OPEN", "ESCALATE"))


def alert_ledger(transitions: DataFrame) -> DataFrame:
    """One row per alert episode (OPEN up to the next CLEAR): opening, anchor, color and state."""
    w = Window.partitionBy(*KEY).orderBy("snapshot_ts")
    t = transitions.filter(F.col("action") != "NONE")
    t = t.withColumn("episode", F.sum(F.when(F.col("action") == "OPEN", 1).otherwise(0))
                     .over(w.rowsBetween(Window.unboundedPreceding, 0)))
    g = t.groupBy(*KEY, "episode").agg(
        F.min(F.when(F.col("action") == "OPEN", F.col("snapshot_ts"))).alias("opened_ts"),
        F.max(F.when(F.col("action").isin("OPEN", "CHANGE"), F.col("snapshot_ts"))).alias("anchor_ts"),
        F.max_by(F.col("color"), F.when(F.col("action") != "CLEAR", F.col("snapshot_ts"))).alias("color"),
        F.max(F.when(F.col("action") == "CLEAR", F.col("snapshot_ts"))).alias("cleared_ts"))
    return g.filter(F.col("opened_ts").isNotNull()).select(
        *KEY, "opened_ts", "anchor_ts", "color",
        F.when(F.col("cleared_ts").isNotNull(), "ADDRESSED").otherwise("NEW").alias("state"), "cleared_ts")


def backup_alert_digest(transitions: DataFrame) -> DataFrame:
    """One notification per backup rule and run across all spaces.

    ``transitions`` are escalating alerts whose object is ``space:rule``.
    Precedence: escalated, then opened or reminded, then cleared; the digest
    names how many objects are in the chosen state and the highest severity.
    """
    t = (transitions.filter("notify")
         .withColumn("rule", F.substring_index("object", ":", -1))
         .withColumn("prec", F.when(F.col("action") == "ESCALATE", 3)
                     .when(F.col("action").isin("OPEN", "REMIND"), 2).when(F.col("action") == "CLEAR", 1)))
    g = t.groupBy("instance_id", "snapshot_ts", "rule").agg(F.max("prec").alias("prec"))
    j = t.join(g, ["instance_id", "snapshot_ts", "rule", "prec"])
    return j.groupBy("instance_id", "snapshot_ts", "rule").agg(
        F.max(F.when(F.col("prec") == 3, "ESCALATE").when(F.col("prec") == 2, "OPEN_OR_REMIND")
              .otherwise("CLEAR")).alias("digest"),
        F.count(F.lit(1)).alias("objects"), F.max("severity").alias("severity"),
        F.sort_array(F.collect_set("object")).alias("object_list"))

"""Alert policies against sequential models, on made-up color sequences and on the sample tables."""

import datetime as dt


from fleetscope.operators import alerts
from fleetscope.plans import alert_jobs as AJ


def level_model(colors, num_alarms=3, runs=None):
    out, color, anchor = [], None, None
    for run, c in zip(runs or range(1, len(colors) + 1), colors):
        if c is None:
            out.append("NONE" if color is None else "CLEAR")
            color = None
        elif color is None:
            out.append("OPEN")
            color, anchor = c, run
        elif c != color:
            out.append("CHANGE")
            color, anchor = c, run
        else:
            out.append("REMIND" if num_alarms == 0 or run < anchor + num_alarms else "HOLD")
    return out


def escalating_model(breaches, num_alarms=3, k=5):
    out, color, anchor = [], None, None
    for run, b in enumerate(breaches, start=1):
        if not b:
            out.append("NONE" if color is None else "CLEAR")
            color = None
        elif color is None:
            out.append("OPEN")
            color, anchor = "YELLOW", run
        elif color == "YELLOW" and k and run >= anchor + k:
            out.append("ESCALATE")
            color, anchor = "RED", run
        else:
            out.append("REMIND" if num_alarms == 0 or run < anchor + num_alarms else "HOLD")
    return out


def latched_model(colors):
    out, color = [], None
    rank = {"YELLOW": 1, "RED": 2}
    for c in colors:
        if c is None:
            out.append("NONE" if color is None else "CLEAR")
            color = None
        elif color is None:
            out.append("OPEN")
            color = c
        elif color == "YELLOW" and c == "RED":
            out.append("ESCALATE")
            color = "RED"
        else:
            out.append("HOLD")
    return out


def _frame(spark, values, field):
    base = dt.datetime(2026, 3, 1)
    rows = [(1, "obj", base + dt.timedelta(hours=12 * i), v) for i, v in enumerate(values)]
    typ = "string" if field == "color" else "boolean"
    return spark.createDataFrame(rows, f"instance_id long, object string, snapshot_ts timestamp_ntz, {field} {typ}")


def _actions(df):
    return [r.action for r in df.orderBy("snapshot_ts").collect()]


Y, R = "YELLOW", "RED"


def test_level_example(spark):
    seq = [Y, Y, Y, Y, R, R, Y, None, None]
    f = _frame(spark, seq, "color")
    got = _actions(alerts.level_alerts(f, f))
    assert got == ["OPEN", "REMIND", "REMIND", "HOLD", "CHANGE", "REMIND", "CHANGE", "CLEAR", "NONE"]
    assert got == level_model(seq)


def test_escalating_example(spark):
    seq = [True] * 9 + [False]
    f = _frame(spark, seq, "breach")
    got = _actions(alerts.escalating_alerts(f, f))
    assert got == ["OPEN", "REMIND", "REMIND", "HOLD", "HOLD", "ESCALATE", "REMIND", "REMIND", "HOLD", "CLEAR"]
    assert got == escalating_model(seq)


def test_latched_example(spark):
    seq = [Y, Y, R, Y, R, None]
    f = _frame(spark, seq, "color")
    got = _actions(alerts.latched_alerts(f, f))
    assert got == ["OPEN", "HOLD", "ESCALATE", "HOLD", "HOLD", "CLEAR"]
    assert got == latched_model(seq)


def test_random_sequences_match_models(spark):
    import random
    rnd = random.Random(7)
    colors = [rnd.choice([None, None, Y, R, Y]) for _ in range(300)]
    f = _frame(spark, colors, "color")
    assert _actions(alerts.level_alerts(f, f)) == level_model(colors)
    assert _actions(alerts.latched_alerts(f, f)) == latched_model(colors)
    b = _frame(spark, [c is not None for c in colors], "breach")
    assert _actions(alerts.escalating_alerts(b, b)) == escalating_model([c is not None for c in colors])


def _by_object(rows, field):
    seqs = {}
    for r in sorted(rows, key=lambda r: (r.instance_id, r.object, r.snapshot_ts)):
        seqs.setdefault((r.instance_id, r.object), []).append(getattr(r, field))
    return seqs


def test_ledger_one_row_per_episode(spark, sample):
    root, _ = sample
    trans = AJ.space_alerts(spark, root)
    opens = trans.filter("action = 'OPEN'").count()
    ledger = AJ.alert_ledger(spark, root)
    assert ledger.count() == opens
    assert ledger.filter("state = 'NEW' and cleared_ts is not null").count() == 0

"""Conversation repair against a plain table of the cheapest edits, on made-up conversations."""

import hashlib
import itertools
import random

import pytest

from fleetscope.llm import conversation_repair as cr

FIT = {"": "su", "s": "u", "u": "a", "a": "u"}


def faults(rows):
    seen, out = set(), []
    for role, text in rows:
        body = text.strip(" \t\n\x0b\x0c\r")
        out.append("blank" if not body else "duplicate" if (role, text) in seen else "" if body[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def brute_force(rows):
    """(cost, audit, repaired turns): the least over all edits, place by place from the end."""
    marks = faults(rows)
    best = {"": (0, "", ()), "s": (4, "II", (("user", ""), ("assistant", ""))), "u": (2, "I", (("assistant", ""),)),
            "a": (0, "", ())}
    for (role, text), mark in reversed(list(zip(rows, marks, strict=True))):
        must_go = mark in ("blank", "duplicate")
        taken = {}
        for before in FIT:
            need = "assistant" if before == "u" else "user"
            options = [(best[before], 3, "D", ())]
            if not must_go:
                extra = mark == "truncated"
                options.append((best[need[0]], 2 + extra, "R", ((need, text),)))
                if role[:1] and role[0] in FIT[before]:
                    options.append((best[role[0]], extra, "K", ((role, text),)))
            taken[before] = min((b[0] + cost, edit + b[1], turns + b[2]) for b, cost, edit, turns in options)
        for _ in range(3):              # turns may be inserted before this one
            for before in FIT:
                need = "assistant" if before == "u" else "user"
                cost, audit, turns = taken[need[0]]
                taken[before] = min(taken[before], (cost + 2, "I" + audit, ((need, ""), *turns)))
        best = taken
    return best[""]


def made_up(rnd, n):
    """Made-up turns, mostly in order, some of them faulty."""
    out = []
    for i in range(n):
        role = rnd.choice(["user", "assistant"]) if rnd.random() < 0.2 else ["user", "assistant"][i % 2]
        role = rnd.choice(["system", "tool", "", " "]) if rnd.random() < 0.1 else role
        out.append((role, rnd.choice(["", " \n", "a.", "b!", "no end", "x? ", f"t{i}.", f"t{i}.", f"t{i}.", f"t{i}"])))
    return out


def test_edits_equal_brute_force():
    rnd = random.Random(1)
    codes = {"": 0, "blank": 1, "duplicate": 2, "truncated": 3}
    roles = {"s": 1, "u": 2, "a": 3}
    cases = [made_up(rnd, rnd.randrange(12)) for _ in range(1500)]
    cases += [[(r, f"{i}.") for i, r in enumerate(c)] for n in range(5) for c in itertools.product(["system", "user", "assistant"], repeat=n)]
    for rows in cases:
        turns = [roles.get(r[:1], 0) + 4 * codes[f] for (r, _), f in zip(rows, faults(rows), strict=True)]
        cost, edits, last = cr.cheapest_edits(turns, 0, (0, 4, 2, 0))
        assert (cost, edits + cr.CLOSING[last]) == brute_force(rows)[:2], rows


@pytest.mark.parametrize("piece", [64, 3])
def test_report_equals_brute_force(spark, monkeypatch, piece):
    rnd = random.Random(4)
    rows, numbers = [], {}
    for conv in [*range(60), None]:
        turns = made_up(rnd, rnd.choice([1, 2, 5, 9, 200 if conv == 7 else 3]))
        number = [n for n in range(len(turns) * 2) if rnd.random() < 0.9][:len(turns)]
        number[0] = None if rnd.random() < 0.2 else number[0]
        turns = turns[:len(number)]
        if rnd.random() < 0.3:
            turns.append(turns[-1])
            number.append(number[-1])
        numbers[conv] = (number, turns)
        rows += [(conv, n, r, t, "x") for n, (r, t) in zip(number, turns, strict=True)]
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string")
    monkeypatch.setattr(cr, "PIECE", piece)
    ids = spark.createDataFrame([(c,) for c in [*numbers, 99, 99]], "conv_id long")
    got = {r.conv_id: r for r in cr.repair_report(df, ids).collect()}
    assert set(got) == {*numbers, 99}
    for conv, (number, turns) in numbers.items():
        cost, audit, repaired = brute_force(turns)
        marks = faults(turns)
        known = {n for n in number if n is not None}
        text = "\n".join(f"{r}:{t}" for r, t in repaired)
        initials = ["".join(r[:1] for r, _ in pair) for pair in zip(turns, turns[1:], strict=False)]
        r = got[conv]
        assert (r.cost, r.audit, r.repaired_sha256) == (cost, audit, hashlib.sha256(text.encode()).hexdigest()), turns
        assert (r.blank, r.duplicate, r.truncated) == tuple(marks.count(m) for m in cr.FAULTS[1:])
        assert r.illegal == sum(i not in ("su", "ua", "au") for i in initials)
        assert r.gaps == (max(known) - min(known) + 1 - len(known) if known else 0)
    assert tuple(got[99])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())


def test_null_roles_and_texts_and_an_empty_table(spark):
    df = spark.createDataFrame([(1, 0, None, "Hi."), (1, 1, "assistant", None)], "conv_id int, turn int, role string, text string")
    row = cr.repair_report(df).first()
    assert (row.blank, row.illegal, row.audit, row.cost) == (1, 1, "DD", 6)
    audits = cr.audit_conversations(df)
    assert cr.repair(df, audits).count() == 0
    assert cr.repair_report(df.limit(0)).count() == 0


def test_pieces_put_together_equal_the_whole():
    rnd = random.Random(9)
    for _ in range(300):
        turns = [rnd.choice([0, 1, 1, 2, 3, 13]) + (rnd.choice([0, 0, 4, 8]) if rnd.random() < 0.5 else 0) for _ in range(12)]
        turns = [t if t < 16 else 0 for t in turns]
        cost, edits, last = cr.cheapest_edits(turns, 0, (0, 4, 2, 0))
        parts = [{"ways": cr._solve(turns[i:i + 3], False), "turns": 0, "faults": [0] * 3, "illegal": 0, "roles": [2, 3]}
                 for i in range(0, 12, 3)]
        whole = cr._put_together(parts)
        assert (whole["cost"], whole["audit"]) == (cost, edits + cr.CLOSING[last]), turns

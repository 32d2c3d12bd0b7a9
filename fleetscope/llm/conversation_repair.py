"""Repair of the turn structure of conversations by the cheapest edits.

A repaired conversation has an optional system turn and then user and assistant
turns by turns, or no turn at all.  Turns are deleted (D), inserted empty (I),
kept (K) or given another role (R).  The edits are found by iterative-deepening
A*: depth-first search in alphabetical order of the edits under a rising cost
bound, so the first way through is the cheapest, and the first of its cost.

Only one small number per turn is searched, in pieces of a few dozen turns.  A
conversation of many pieces is spread over tasks: each piece is solved for every
role that may stand before and after it, and the solutions are put together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from math import inf

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.session import checkpoint_root

PIECE = 64                                   # turns searched at a time
BLANKS = " \t\n\x0b\x0c\r"
ROLES = ["", "system", "user", "assistant"]  # 0: another role, or the beginning
FAULTS = ["", "blank", "duplicate", "truncated"]
MAY_FOLLOW = ((1, 2), (2,), (3,), (2,))      # roles that fit after each role
NEEDED = (2, 2, 3, 2)                        # the role of a turn inserted or changed there
CLOSING = ("", "II", "I", "")                # edits that end a conversation after each role
COSTS = {"D": 3, "I": 2, "K": 0, "R": 2}
SUMS = ["gaps", *FAULTS[1:], "illegal", "cost"]
TRUNCATED = 1                                # cost of a truncated turn that stays


def _bounds(turns: Sequence[int], ends: Sequence[float]) -> list[float]:
    """For each place and role before it, what the turns from there on cost at least (at 4 * place + role).

    Blank and repeated turns must go.  Two neighbours left that do not fit cost
    an edit, and so does one that fits nowhere; no turn is counted twice.
    """
    least = min(ends)
    out: list[float] = [0] * (4 * len(turns)) + list(ends)
    rest, gone, role, clash = least, 0, None, 0.0     # of the next turn that may stay: its role, and the cost if edited
    for i in range(len(turns) - 1, -1, -1):
        own, fault = turns[i] % 4, turns[i] // 4
        if fault in (1, 2):
            rest, gone, clash = rest + 3, gone + 3, clash + 3
        else:
            extra = TRUNCATED if fault else 0
            if role is None:
                beside = gone + min(ends[own], 2 + least)
            else:
                beside = 0 if role in MAY_FOLLOW[own] else clash
            rest, clash, role, gone = max(extra + rest + (0 if own else 2), extra + (beside if own else 0)), \
                extra + 2 + rest, own, 0
        for before in range(4):
            if role is None:
                out[4 * i + before] = gone + min(ends[before], 2 + least)
            else:
                out[4 * i + before] = rest if role in MAY_FOLLOW[before] else max(rest, clash)
    return out


def cheapest_edits(turns: Sequence[int], before: int, ends: Sequence[float]) -> tuple[float, str, int] | None:
    """(cost, edits, last role) for turns that follow the role ``before``; None if no edits lead there.

    A turn is its role plus 4 times its fault.  ``ends`` is what each last role
    costs.  Of equally cheap edits the first in alphabetical order are taken.
    """
    least = _bounds(turns, ends)             # raised wherever the search fails
    edits: list[str] = []
    last = 0

    def search(i: int, role: int, left: float) -> float:
        """0 if the rest costs at most ``left``, else how much more it costs at least."""
        nonlocal last
        need = least[4 * i + role]
        if need > left:
            return need - left
        if i == len(turns):
            last = role
            return 0
        own, fault = turns[i] % 4, turns[i] // 4
        ways = [("D", i + 1, role, 3), ("I", i, NEEDED[role], 2)]
        if fault not in (1, 2):
            extra = TRUNCATED if fault else 0
            if own in MAY_FOLLOW[role]:
                ways.append(("K", i + 1, own, extra))
            ways.append(("R", i + 1, NEEDED[role], 2 + extra))
        more = inf
        for edit, j, then, cost in ways:
            edits.append(edit)
            short = search(j, then, left - cost)
            if not short:
                return 0
            edits.pop()
            more = min(more, short)
        least[4 * i + role] = max(least[4 * i + role], left + more)
        return more

    bound = least[before]
    while bound < 5 * len(turns) + 10:       # deleting everything and inserting what is needed costs less
        short = search(0, before, bound)
        if not short:
            return bound, "".join(edits), last
        bound += short
    return None


def _turns(conversations: DataFrame, columns: Sequence[str]) -> DataFrame:
    conv, turn, role, text = (F.col(f"`{c}`") for c in columns)
    role, text = F.coalesce(role, F.lit(" ")), F.coalesce(text, F.lit(" "))
    return conversations.select(conv.alias("conv"), turn.alias("turn"), role.alias("role"), text.alias("text"),
                                F.unhex(F.md5(F.concat(F.length(role), F.lit(":"), role, text))).alias("digest"))


def _code(role: Column, text: Column, again: Column) -> Column:
    """A turn's role plus 4 times its first fault."""
    body = F.rtrim(text, F.lit(BLANKS))
    number = F.lit(0)
    for i, name in enumerate(ROLES[1:], 1):
        number = F.when(F.substring(role, 1, 1) == name[0], i).otherwise(number)
    fault = F.when(body == "", 1).when(again, 2).when(~F.substring(body, -1, 1).isin(".", "!", "?"), 3).otherwise(0)
    return number + 4 * fault


def _emptied(turns: list[int], before: int) -> list[dict]:
    """Edits that leave no user or assistant turn: all are deleted, but for a system turn at the beginning."""
    n, gone = len(turns), COSTS["D"]
    out = [{"before": before, "after": before, "cost": gone * n, "edits": "D" * n}]
    stays = [(TRUNCATED if t // 4 else 0, -i) for i, t in enumerate(turns) if t in (1, 13)]
    if not before and stays:                 # the last of the cheapest comes first in alphabetical order
        extra, i = min(stays)
        out.append({"before": 0, "after": 1, "cost": gone * (n - 1) + extra, "edits": "D" * -i + "K" + "D" * (n - 1 + i)})
    return out


def _solve(turns: list[int], whole: bool) -> list[dict]:
    """The best edits for each role before and after; for a whole conversation those that complete it."""
    if whole:
        closing = [COSTS["I"] * len(c) for c in CLOSING]
        cost, edits, last = cheapest_edits(turns, 0, closing)
        return [{"before": 0, "after": last, "cost": int(cost - closing[last]), "edits": edits}]
    out = _emptied(turns, 0) + _emptied(turns, 1)
    for before in range(4):
        for after in (2, 3):
            cost, edits, last = cheapest_edits(turns, before, [0 if r == after else inf for r in range(4)])
            out.append({"before": before, "after": last, "cost": int(cost), "edits": edits})
    return out


PIECES = ("place long, roles array<int>, faults array<long>, illegal long, first_turn long, last_turn long, turns long, "
          "ways array<struct<before: int, after: int, cost: long, edits: string>>")


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted turns as solved pieces of one conversation each."""
    place, conv, turns, numbers, pieces_of_conv, previous = TaskContext.get().partitionId() << 40, None, [], [], 0, None
    first_conv = True

    def piece(whole: bool) -> dict:
        known = [t for t in numbers if t is not None]
        roles = [t % 4 for t in turns]
        faults = [t // 4 for t in turns]
        return {"conv": conv, "place": place, "roles": [roles[0], roles[-1]],
                "faults": [faults.count(f) for f in range(1, len(FAULTS))],
                "illegal": sum(not a or b not in MAY_FOLLOW[a] for a, b in zip(roles, roles[1:], strict=False)),
                "first_turn": known[0] if known else None, "last_turn": known[-1] if known else None,
                "turns": len(set(known)), "ways": _solve(turns, whole)}

    schema = None
    for batch in batches:
        schema, out = batch.schema.field("conv").type, []
        for row in zip(*(batch.column(c).to_pylist() for c in ("conv", "turn", "digest", "code")), strict=True):
            if turns and (row[0] != conv or len(turns) == PIECE):
                # The first and the last conversation of a task may go on in another one.
                out.append(piece(row[0] != conv and not pieces_of_conv and not first_conv))
                first_conv = first_conv and row[0] == conv
                pieces_of_conv = pieces_of_conv + 1 if row[0] == conv else 0
                place, turns, numbers = place + 1, [], []
            conv = row[0]
            code = row[3] % 4 + 8 if row[:3] == previous and row[3] // 4 != 1 else row[3]
            previous = row[:3]
            turns.append(code)
            numbers.append(row[1])
        yield _batch(out, schema)
    if turns:
        yield _batch([piece(False)], schema)


def _batch(rows: list[dict], conv_type: pa.DataType) -> pa.RecordBatch:
    ways = pa.list_(pa.struct([("before", pa.int32()), ("after", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())]))
    kinds = {"conv": conv_type, "roles": pa.list_(pa.int32()), "faults": pa.list_(pa.int64()), "ways": ways}
    names = ["conv", "place", "roles", "faults", "illegal", "first_turn", "last_turn", "turns", "ways"]
    return pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], kinds.get(n, pa.int64())) for n in names], names)


def _put_together(pieces: list[dict]) -> dict:
    """Sums and the cheapest edits of a conversation from its pieces in order."""
    best, choices = [(COSTS["I"] * len(c), "") for c in CLOSING], []
    for p in reversed(pieces):
        ways = {}
        for w in p["ways"]:
            way = (w["cost"] + best[w["after"]][0], w["edits"], w["after"])
            ways[w["before"]] = min(ways.get(w["before"], (inf,)), way)
        choices.append(ways)
        best = [ways.get(r, (inf,)) for r in range(4)]
    role, audit = 0, []
    for ways in reversed(choices):
        _, edits, role = ways[role]
        audit.append(edits)
    numbered = [p for p in pieces if p["turns"]]
    distinct = sum(p["turns"] for p in numbered) - sum(
        a["last_turn"] == b["first_turn"] for a, b in zip(numbered, numbered[1:], strict=False))
    out = {"gaps": numbered[-1]["last_turn"] - numbered[0]["first_turn"] + 1 - distinct if numbered else 0}
    out |= {name: sum(p["faults"][i] for p in pieces) for i, name in enumerate(FAULTS[1:])}
    between = [(a["roles"][1], b["roles"][0]) for a, b in zip(pieces, pieces[1:], strict=False)]
    return out | {"illegal": sum(p["illegal"] for p in pieces) + sum(not a or b not in MAY_FOLLOW[a] for a, b in between),
                  "cost": best[0][0], "audit": "".join(audit) + CLOSING[role]}


def audit_conversations(conversations: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                        text_col: str = "text") -> DataFrame:
    """One row per conversation: ``(conv_col, gaps, blank, duplicate, truncated, illegal, cost, audit)``.

    Turns stand in the order of their number, those without one first, and
    copies side by side.  A turn's first fault counts: blank, a duplicate of an
    earlier turn's role and text, or truncated, without ``.``, ``!`` or ``?`` at
    its end.  ``gaps`` counts the numbers missing between the first and the last
    turn, and ``illegal`` the neighbours whose roles do not follow each other.
    ``audit`` has a letter for each edit in order (see the module), and ``cost``
    is 3 for each D, 2 for each I or R, and 1 for a truncated turn that stays.

    Null roles and texts count as one space.  A role is known by its first
    letter (s, u or a); others are changed or deleted.  Rows without a
    conversation id are one conversation.  Of an empty table nothing is
    returned.  Turn numbers are integers.  A conversation's audit is one value, so it must fit in memory, at
    about 20 bytes a turn while it is put together.
    """
    checkpoint_root(conversations.sparkSession)
    turns = _turns(conversations, [conv_col, turn_col, role_col, text_col]).withColumn("turn", F.col("turn").cast("long"))
    coded = turns.select("conv", "turn", "digest", _code(F.col("role"), F.col("text"), F.lit(False)).alias("code"))
    first = coded.groupBy(F.col("conv").alias("c"), F.col("digest").alias("d")).agg(F.min(F.struct("turn")).alias("first"))
    again = ~F.struct("turn").eqNullSafe(F.col("first")) & (F.floor(F.col("code") / 4) != 1)
    marked = coded.join(first, F.col("conv").eqNullSafe(F.col("c")) & (F.col("digest") == F.col("d"))).select(
        "conv", "turn", "digest", F.when(again, F.col("code") % 4 + 8).otherwise(F.col("code")).cast("int").alias("code"))
    kind = coded.schema["conv"].dataType.simpleString()
    pieces = (marked.repartitionByRange("conv", "turn", "digest").sortWithinPartitions("conv", "turn", "digest")
              .mapInArrow(_pieces, f"conv {kind}, {PIECES}"))
    gathered = pieces.groupBy("conv").agg(F.sort_array(F.collect_list(F.struct(
        "place", "roles", "faults", "illegal", "first_turn", "last_turn", "turns", "ways"))).alias("pieces"))
    def put_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_put_together(p.as_py()) for p in batch.column("pieces")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv"), *(pa.array([r[n] for r in rows], pa.int64()) for n in SUMS),
                 pa.array([r["audit"] for r in rows], pa.string())], ["conv", *SUMS, "audit"])

    return gathered.mapInArrow(put_together, f"conv {kind}, {', '.join(f'{n} long' for n in SUMS)}, audit string") \
        .withColumnRenamed("conv", conv_col)


def repair(conversations: DataFrame, audits: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
           role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The repaired turns ``(conv_col, place, role_col, text_col)`` by the edits in ``audits``, from place 0 on.

    Each conversation lies in one partition, in order.  Inserted turns have an
    empty text.  Turns are streamed, so a conversation may exceed the memory.
    """
    turns = _turns(conversations, [conv_col, turn_col, role_col, text_col])
    edits = audits.select(F.col(f"`{conv_col}`").alias("conv"), "audit")
    rows = (turns.withColumn("is_turn", F.lit(True))
            .unionByName(edits.withColumn("is_turn", F.lit(False)), allowMissingColumns=True)
            .repartition("conv").sortWithinPartitions("conv", "is_turn", "turn", "digest"))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, audit, at, place, before, kind = None, "", 0, 0, 0, None
        out: list[tuple] = []

        def put(role: str, text: str) -> None:
            nonlocal place, before
            out.append((conv, place, role, text))
            place += 1
            before = next((i for i, name in enumerate(ROLES) if i and role[:1] == name[0]), 0)

        def insert() -> None:
            nonlocal at
            while audit[at:at + 1] == "I":
                put(ROLES[NEEDED[before]], "")
                at += 1

        def batch_of() -> pa.RecordBatch:
            columns = list(zip(*out, strict=True)) if out else [()] * 4
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                columns, (kind, pa.int64(), pa.string(), pa.string()), strict=True)], ["conv", "place", "role", "text"])

        for batch in batches:
            kind, out = batch.schema.field("conv").type, []
            for row in zip(*(batch.column(c).to_pylist() for c in ("conv", "audit", "role", "text")), strict=True):
                if row[1] is not None:                   # the edits come before a conversation's turns
                    insert()
                    conv, audit, at, place, before = row[0], row[1], 0, 0, 0
                    continue
                insert()
                edit, at = audit[at], at + 1
                if edit != "D":
                    put(row[2] if edit == "K" else ROLES[NEEDED[before]], row[3])
            yield batch_of()
        out = []
        insert()
        if out:
            yield batch_of()

    kind = turns.schema["conv"].dataType.simpleString()
    return rows.select("conv", "audit", "role", "text").mapInArrow(
        apply, f"conv {kind}, place long, role string, text string") \
        .withColumnsRenamed({"conv": conv_col, "role": role_col, "text": text_col})


def digests(repaired: DataFrame, conv_col: str = "conv_id", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """``(conv_col, repaired_sha256)`` of the lines ``role:text`` of what :func:`repair` returned, joined by line breaks.

    Conversations without a turn have no row.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, running, kind = None, None, None
        for batch in batches:
            kind, done = batch.schema.field(0).type, []
            for name, place, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if not place:
                    if running:
                        done.append((conv, running.hexdigest()))
                    conv, running = name, hashlib.sha256()
                else:
                    running.update(b"\n")
                running.update(f"{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], kind), pa.array([d[1] for d in done], pa.string())],
                                             ["conv", "repaired_sha256"])
        if running:
            yield pa.RecordBatch.from_arrays([pa.array([conv], kind), pa.array([running.hexdigest()])],
                                             ["conv", "repaired_sha256"])

    kind = repaired.schema[conv_col].dataType.simpleString()
    return repaired.select(conv_col, "place", role_col, text_col) \
        .mapInArrow(digest, f"conv {kind}, repaired_sha256 string").withColumnRenamed("conv", conv_col)


def repair_report(conversations: DataFrame, ids: DataFrame | None = None, conv_col: str = "conv_id") -> DataFrame:
    """:func:`audit_conversations` with the digest of each repaired conversation.

    Conversations that only ``ids`` (``conv_col``) lists have no turns: zeros,
    an empty audit and the digest of an empty text.
    """
    audits = audit_conversations(conversations, conv_col).checkpoint()
    found = digests(repair(conversations, audits, conv_col), conv_col).withColumnRenamed(conv_col, "key")
    out = audits.join(found, F.col(f"`{conv_col}`").eqNullSafe(F.col("key")), "left").drop("key")
    if ids is not None:
        known = ids.select(F.col(f"`{conv_col}`").alias("key")).distinct()
        out = known.join(out, F.col("key").eqNullSafe(F.col(f"`{conv_col}`")), "left").drop(conv_col) \
            .withColumnRenamed("key", conv_col)
    return out.fillna({**dict.fromkeys(SUMS, 0), "audit": ""}).withColumn(
        "repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)))

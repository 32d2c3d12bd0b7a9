"""Exact top-k search by integer inner product, with MaxScore pruning over blocks of vectors.

A dimension is a query term and its posting list the vectors with a component
there.  The terms' score bounds split them into essential ones, without which
no vector can enter the top k, and others.  Essential lists are read for all
vectors of a block, the others only for vectors that can still compete.  Each
block of queries meets each block of vectors once, and the best of all blocks
are merged.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 2048                 # vectors in a block
STEP = 8                     # further terms read before each check for vectors out of the race


def _pack(scale: float):
    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows of one task as blocks of whole-number vectors of equal length; others take no part."""
        waiting: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

        def block(width: int) -> pd.DataFrame:
            ids, rows = (np.concatenate(x) for x in zip(*waiting.pop(width), strict=True))
            return pd.DataFrame({"width": [width], "ids": [ids.tobytes()], "rows": [rows.tobytes()]})

        for pdf in frames:
            pdf = pdf.dropna()
            widths = pdf["vector"].map(len)
            for width, part in pdf.groupby(widths):
                if width:
                    values = np.floor(np.stack(part["vector"].to_list()).astype(np.float64) * scale)
                    good = np.isfinite(values).all(axis=1)
                    ids, values = part["id"].to_numpy(np.int64)[good], values[good].astype("<i8")
                    for a in range(0, len(ids), BLOCK):
                        waiting.setdefault(width, []).append((ids[a:a + BLOCK], values[a:a + BLOCK]))
                        if sum(len(i) for i, _ in waiting[width]) >= BLOCK:
                            yield block(width)
        for width in list(waiting):
            yield block(width)

    return pack


def max_score(query: np.ndarray, own: int, ids: np.ndarray, rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(ids, scores) of the k best of ``rows`` but ``own``, ties to the smaller id."""
    bounds = np.maximum(query * rows.min(axis=0), query * rows.max(axis=0))
    terms = np.argsort(-bounds, kind="stable")
    rest = np.append(np.cumsum(bounds[terms][::-1])[::-1], 0)     # most that the terms from each on can add
    query, best_ids, best = query[terms], np.empty(0, np.int64), np.empty(0, np.int64)
    for a in range(0, len(ids), BLOCK // 8):
        names, part = ids[a:a + BLOCK // 8], rows[a:a + BLOCK // 8]
        part, names = part[names != own], names[names != own]
        floor = best[-1] if len(best) == k else None
        essential = len(terms) if floor is None else int(np.argmax(rest < floor)) if (rest < floor).any() else len(terms)
        scores = part[:, terms[:essential]] @ query[:essential]
        for at in range(essential, len(terms), STEP):
            alive = scores + rest[at] >= floor
            names, part, scores = names[alive], part[alive], scores[alive]
            scores = scores + part[:, terms[at:at + STEP]] @ query[at:at + STEP]
        best_ids, best = np.concatenate([best_ids, names]), np.concatenate([best, scores])
        order = np.lexsort((best_ids, -best))[:k]
        best_ids, best = best_ids[order], best[order]
    return best_ids, best


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding",
          scale: float = 1024.0, spread: int | None = None) -> DataFrame:
    """``(query_id, rank, id_col, score)``: each query's k best vectors by inner product of ``floor(scale * x)``.

    Ties go to the smaller id and a query never finds rows of its own id.
    Vectors that are null or empty, hold a null or non-finite component, or
    have another length than the query take no part.  A repeated row counts as
    often as it occurs among ``vectors``, and once among ``queries``; different
    vectors under one query id each get their own k best.  With fewer than k
    others, all are returned.

    Query blocks are copied to ``spread`` groups of vector blocks, which sets
    how many tasks share the work: by default one for each four full blocks, and
    32 at least.
    """
    spread = spread or max(32, vectors.count() // (4 * BLOCK))
    kind = "width int, ids binary, rows binary"

    def rows_of(df: DataFrame) -> DataFrame:
        return df.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{vector_col}`").alias("vector"))

    # Copies of a query would each find the same neighbours, which then fill several places.
    whole = F.transform("vector", lambda x: F.when(F.abs(x) < float("inf"), F.floor(x.cast("double") * scale)))
    once = rows_of(queries).select("id", whole.alias("vector")).distinct()
    groups = F.explode(F.sequence(F.lit(0), F.lit(spread - 1)))
    asked = once.mapInPandas(_pack(1.0), kind).select(groups.alias("part"), "width", F.col("ids").alias("query_ids"),
                                   F.col("rows").alias("query_rows"))
    pairs = rows_of(vectors).mapInPandas(_pack(scale), kind).withColumn("part", F.pmod(F.xxhash64("ids"), F.lit(spread)).cast("int")) \
        .join(asked, ["part", "width"])

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in frames:
            for row in pdf.itertuples(index=False):
                ids, rows = np.frombuffer(row.ids, "<i8"), np.frombuffer(row.rows, "<i8").reshape(-1, row.width)
                found = []
                for own, query in zip(np.frombuffer(row.query_ids, "<i8"),
                                      np.frombuffer(row.query_rows, "<i8").reshape(-1, row.width), strict=True):
                    names, scores = max_score(query, own, ids, rows, k)
                    digest = hashlib.blake2b(query.tobytes(), digest_size=16).digest()
                    found.append(pd.DataFrame({"query_id": own, "query": digest, "id": names, "score": scores}))
                yield pd.concat(found)

    best = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "id")
    return (pairs.mapInPandas(search, "query_id long, query binary, id long, score long")
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))

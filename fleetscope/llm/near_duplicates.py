"""Near-duplicate documents by exact Jaccard similarity of five-word shingles.

Documents with equal word sequences are one *text* with copies; only texts are
compared.  MinHash bands propose candidates: pairs that share a band.  Their
MinHash values are compared a few at a time, and a pair is dropped once the
posterior probability that its similarity reaches the threshold falls below a
tolerance.  The components of what is left are small however common a passage
is; within them all values count, and pairs are verified on their shingle sets.
Pairs never become rows: tasks return counts and spanning links.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.llm import shingles
from fleetscope.llm.components import connected_components
from fleetscope.session import checkpoint_root

STEP = 25                    # MinHash values compared before each look at the posterior
SKETCH = 50                  # values of each text that travel with its bands
BLOCK_TEXTS = 500            # a band or component of more texts is compared block by block
BLOCK_WORDS = 1_000_000      # likewise for the words in a group of components


def least_matches(threshold: float, tolerance: float) -> list[int]:
    """Fewest matches to keep a pair after each STEP values.

    With a uniform prior on the match rate, the posterior probability that the
    rate exceeds p after m matches in n values is P(Binomial(n + 1, p) <= m).
    One-byte values of different minima agree once in 256, which raises p.
    """
    p = threshold + (1 - threshold) / 256
    out = []
    for n in range(STEP, shingles.HASHES + 1, STEP):
        below, m = 0.0, -1
        while below < tolerance:
            m += 1
            below += math.comb(n + 1, m) * p ** m * (1 - p) ** (n + 1 - m)
        out.append(m)
    return out


def _fingerprints(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in frames:
        for part in shingles.batches(texts := pdf["text"].fillna("").tolist()):
            hashes, offsets, words, sequence = shingles.shingle(texts[part])
            some = words > 0
            bands = np.empty((len(words), 0), dtype=np.int64)
            values = np.empty((len(words), 0), dtype=np.uint8)
            if some.any():
                b, v = shingles.signatures(hashes, np.append(offsets[:-1][some], offsets[-1]))
                bands, values = np.zeros((len(words), b.shape[1]), b.dtype), np.zeros((len(words), v.shape[1]), v.dtype)
                bands[some], values[some] = b, v
            yield pd.DataFrame({"id": pdf["id"].iloc[part], "words": words, "sequence": sequence.view(np.int64),
                                "bands": list(bands), "minhash": [r.tobytes() for r in values]})


def _likely(values: np.ndarray, left: np.ndarray, right: np.ndarray, least: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """The pairs that still may reach the threshold after all values given."""
    matches = np.zeros(len(left), dtype=np.int32)
    for k, m in enumerate(least[:values.shape[1] // STEP]):
        part = values[:, k * STEP:(k + 1) * STEP]
        matches += (part[left] == part[right]).sum(axis=1, dtype=np.int32)
        keep = matches >= m
        left, right, matches = left[keep], right[keep], matches[keep]
    return left, right


def _band_links(least: list[int]):
    def links_of(pdf: pd.DataFrame) -> pd.DataFrame:
        """Spanning links between the likely pairs of whole groups of texts that share a band."""
        keys = pdf[["band", "low", "high"]].to_numpy()
        cuts = np.concatenate([[0], np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1, [len(pdf)]])
        values = np.frombuffer(b"".join(pdf["sketch"]), dtype=np.uint8).reshape(len(pdf), -1)
        block, halves = pdf["block"].to_numpy(), keys[:, 1] != keys[:, 2]
        ids, same = np.unique(pdf["id"].to_numpy(), return_inverse=True)
        found = []
        for size in np.unique(sizes := np.diff(cuts)):
            a, b = np.triu_indices(size, 1)
            starts = cuts[:-1][sizes == size]
            step = max(1, (1 << 19) // max(len(a), 1))
            for i in range(0, len(starts), step):
                left, right = ((starts[i:i + step, None] + x).ravel() for x in (a, b))
                apart = ~halves[left] | (block[left] != block[right])     # pairs within a block are another group's
                found.append(_likely(values, left[apart], right[apart], least))
        left, right = (same[np.concatenate(x)] for x in zip(*found, strict=True))
        root = _roots(len(ids), left, right)
        linked = root != np.arange(len(ids))
        return pd.DataFrame({"id": ids[linked], "root": ids[root[linked]]})

    def links(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for pdf in frames:
            pdf = pdf if rest is None else pd.concat([rest, pdf], ignore_index=True)
            if len(pdf):
                whole = (pdf[["band", "low", "high"]] != pdf[["band", "low", "high"]].iloc[-1]).any(axis=1).to_numpy()
                rest = pdf[~whole]                                        # its last group may go on
                if whole.any():
                    yield links_of(pdf[whole])
        if rest is not None and len(rest):
            yield links_of(rest)

    return links


def _in_blocks(texts: DataFrame, blocks: F.Column) -> DataFrame:
    """Copies of each text for every pair of blocks (``low``, ``high``) that its ``block`` is in."""
    return (texts.withColumn("blocks", blocks.cast("int"))
            .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))


def _similar_pairs(values: np.ndarray, hashes: list[np.ndarray], left: np.ndarray, right: np.ndarray,
                   least: list[int], threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Of the pairs (left, right), those whose exact Jaccard similarity reaches the threshold."""
    left, right = _likely(values, left, right, least)
    if not len(left):
        return left, right
    order = np.argsort(left, kind="stable")
    left, right = left[order], right[order]
    used = np.unique(np.concatenate([left, right]))
    sizes = np.array([len(hashes[i]) for i in used])
    _, ids = np.unique(np.concatenate([hashes[i] for i in used]), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    left_at, right_at = np.searchsorted(used, left), np.searchsorted(used, right)
    shared = np.empty(len(left), dtype=np.int64)
    marked = np.zeros(ids.max() + 1, dtype=bool)
    cuts = np.concatenate([[0], np.flatnonzero(np.diff(left_at)) + 1, [len(left)]])
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        own = ids[starts[left_at[a]]:starts[left_at[a] + 1]]
        marked[own] = True
        if b - a < 8:
            shared[a:b] = [marked[ids[starts[j]:starts[j + 1]]].sum() for j in right_at[a:b]]
        else:
            shared[a:b] = np.add.reduceat(marked[ids], starts[:-1], dtype=np.int64)[right_at[a:b]]
        marked[own] = False
    good = shared >= threshold * (sizes[left_at] + sizes[right_at] - shared) - 1e-9
    return left[good], right[good]


def _roots(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest index of each of n items' component."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, root[left], low)
        np.minimum.at(new, root[right], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _compare(threshold: float, tolerance: float):
    least = least_matches(threshold, tolerance)

    def compare(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.drop_duplicates("id").sort_values(["component", "id"], ignore_index=True)
        texts, hashes = pdf["text"].tolist(), []
        for part in shingles.batches(texts):
            flat, offsets, _, _ = shingles.shingle(texts[part])
            hashes += [np.unique(flat[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        values = np.frombuffer(b"".join(pdf["minhash"]), dtype=np.uint8).reshape(len(pdf), -1)
        block, component = pdf["block"].to_numpy(), pdf["component"].to_numpy()
        copies = pdf["copies"].to_numpy()
        links, root = np.zeros(len(pdf), dtype=np.int64), np.arange(len(pdf))
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(component)) + 1, [len(pdf)]])
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            left, right = np.triu_indices(b - a, 1)
            if pdf["low"].iat[a] != pdf["high"].iat[a]:     # two blocks: pairs within one are another task's
                apart = block[a + left] != block[a + right]
                left, right = left[apart], right[apart]
            left, right = _similar_pairs(values[a:b], hashes[a:b], left, right, least, threshold)
            np.add.at(links, a + left, copies[a + right])
            np.add.at(links, a + right, copies[a + left])
            root[a:b] = a + _roots(b - a, left, right)
        return pd.DataFrame({"id": pdf["id"], "links": links, "root": pdf["id"].to_numpy()[root],
                             "split": pdf["blocks"] > 1})

    return compare


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8,
                    tolerance: float = 1e-4) -> DataFrame:
    """One row per row of ``docs``: ``(id_col, class_id, n_links, n_copies)``.

    ``class_id`` is the smallest id among all documents reachable over links;
    a link joins two documents whose sets of five-word shingles have a Jaccard
    similarity of at least ``threshold``.  ``n_links`` counts a document's
    links, copies included, and ``n_copies`` the documents with its very words.

    A text that is null, empty or without words is in a class of its own with
    no links; so is a row without an id, whose ``class_id`` is null.  Repeated
    rows are copies of each other; rows that share an id must share the text.
    Ids are integers.  Other columns of ``docs`` are not read.

    The bands find a pair at the threshold with probability above 0.9999, and
    more surely above it.  The pairs of a component are compared in blocks of
    bounded size, so a very large group of different but similar texts costs
    time in proportion to its pairs, spread over tasks, but no memory or rows.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    named = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
    rows = named.filter("id is not null")
    prints = rows.mapInPandas(_fingerprints, "id long, words long, sequence long, bands array<long>, minhash binary") \
        .checkpoint()
    texts = (prints.filter("words > 0").groupBy("sequence", "words")
             .agg(F.min("id").alias("id"), F.count("*").alias("copies"),
                  F.any_value("bands").alias("bands"), F.any_value("minhash").alias("minhash"))).checkpoint()
    members = texts.select("id", F.explode("bands").alias("band"))
    shared = members.join(members.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1"), "band")
    sketches = texts.select("id", F.substring("minhash", 1, SKETCH).alias("sketch"))
    group = ["band", "low", "high"]
    likely = (_in_blocks(shared.join(sketches, "id"), F.ceil(F.col("n") / BLOCK_TEXTS))
              .select(*group, "block", "id", "sketch").repartition(*group).sortWithinPartitions(*group)
              .mapInPandas(_band_links(least_matches(threshold, tolerance)), "id long, root long"))
    found = connected_components(likely)
    grouped = (found.unionByName(found.select(F.col("root").alias("node"), "root").distinct())
               .select(F.col("node").alias("id"), F.col("root").alias("component"))
               .join(texts.select("id", "words", "copies", "minhash"), "id")).checkpoint()
    sizes = (grouped.groupBy("component").agg(F.count("*").alias("n"), F.sum("words").alias("w"))
             .select("component", F.ceil(F.greatest(F.col("n") / BLOCK_TEXTS, F.col("w") / BLOCK_WORDS)).alias("blocks")))
    total = grouped.agg(F.coalesce(F.sum("words"), F.lit(0)), F.count("*")).first()
    bins = max(1, math.ceil(total[0] / BLOCK_WORDS), math.ceil(total[1] / BLOCK_TEXTS))
    one = F.col("blocks") == 1
    placed = (_in_blocks(grouped.join(sizes, "component"), F.col("blocks"))
              .withColumn("group", F.when(one, F.pmod(F.xxhash64("component"), F.lit(bins))).otherwise(F.col("component"))))
    compared = (placed.join(rows, "id")
                .groupBy(one.alias("whole"), "group", "low", "high")
                .applyInPandas(_compare(threshold, tolerance), "id long, links long, root long, split boolean")
                .checkpoint())
    merged = connected_components(compared.filter("split").select("id", "root"))
    linked = (compared.groupBy("id").agg(F.sum("links").alias("links"), F.min("root").alias("root"))
              .join(merged.select(F.col("node").alias("id"), F.col("root").alias("joined")), "id", "left")
              .select("id", "links", F.coalesce("joined", "root").alias("root")))
    classes = (texts.select("id", "sequence", "words", "copies").join(linked, "id", "left")
               .select("sequence", "words", "copies", F.coalesce("root", "id").alias("class"),
                       (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    return (prints.select("id", "sequence", "words")
            .unionByName(named.filter("id is null").select("id"), allowMissingColumns=True)
            .join(classes, ["sequence", "words"], "left")
            .select(F.col("id").alias(id_col), F.coalesce("class", "id").alias("class_id"),
                    F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("copies", F.lit(1)).alias("n_copies")))

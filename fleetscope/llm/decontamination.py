"""Benchmark text inside documents, found with a prefix-filtered join in DataFrame operations alone.

Every ten consecutive words of a benchmark item are a window; a shorter item is
one window.  A document can only hold a window if it holds the window's rarest
word, so documents are joined on that word.  Its offset gives the one place
where the window can begin, which must lie inside the document, and there the
words are compared exactly.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.session import checkpoint_root

WIDTH = 10
# Windows are sent to every task in parts of at most so many bytes; each part is one pass over the documents.
PART_BYTES = 64 << 20
BROADCAST_TOKENS = 1_000_000     # 8 bytes each

_SEPARATORS = "".join(chr(c) for c in range(128) if chr(c) not in string.ascii_letters + string.digits)


def words_of(text: Column) -> Column:
    """Runs of ASCII letters, digits and non-ASCII characters, as written; an empty array for null."""
    bare = F.btrim(F.coalesce(text, F.lit("")), F.lit(_SEPARATORS))
    return F.when(bare == "", F.array().cast("array<string>")) \
        .otherwise(F.split(bare, r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"))


def _lowered(words: Column) -> Column:
    """Words as one string, with A-Z alone lower-cased."""
    return F.translate(F.array_join(words, " "), string.ascii_uppercase, string.ascii_lowercase)


def _token(word: Column) -> Column:
    """A join key equal for words that differ in case only."""
    return F.xxhash64(F.lower(word))


def benchmark_windows(docs: DataFrame, benchmark: DataFrame, text_col: str, item_col: str, item_text_col: str,
                      width: int = WIDTH) -> tuple[DataFrame, DataFrame]:
    """``(token, offset, length, window)`` per distinct window, keyed by its rarest word, and ``(window, item)``.

    Rarity is a word's number of occurrences in all documents; ties are broken by the word's hash, so
    neighbouring windows mostly share their key.
    """
    items = benchmark.select(F.col(f"`{item_col}`").cast("string").alias("item"),
                             words_of(F.col(f"`{item_text_col}`")).alias("words")).filter("size(words) > 0")
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - width, F.lit(0)))
    pieces = items.select("item", "words", F.explode(starts).alias("start")) \
        .select("item", F.slice("words", F.col("start") + 1, width).alias("words"))
    pieces = pieces.select("item", "words", _lowered(F.col("words")).alias("window")).distinct().checkpoint()
    vocabulary = pieces.select(F.explode("words").alias("word")).select(_token(F.col("word")).alias("token")).distinct() \
        .checkpoint()
    if vocabulary.count() <= BROADCAST_TOKENS:       # else all words of the documents are shuffled
        vocabulary = F.broadcast(vocabulary)
    seen = (docs.select(F.explode(words_of(F.col(f"`{text_col}`"))).alias("word"))
            .select(_token(F.col("word")).alias("token"))
            .join(vocabulary, "token").groupBy("token").agg(F.count("*").alias("n")))
    tokens = pieces.dropDuplicates(["window"]).select("window", F.size("words").alias("length"),
                                                      F.posexplode("words").alias("offset", "word")) \
        .withColumn("token", _token(F.col("word"))).join(seen, "token", "left")
    first = Window.partitionBy("window").orderBy(F.coalesce("n", F.lit(0)), "token", "offset")
    keyed = tokens.withColumn("place", F.row_number().over(first)).filter("place = 1 and n > 0")
    return keyed.select("token", "offset", "length", "window").checkpoint(), pieces.select("window", "item").distinct()


def _occurrences(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """``(id, start, length, window)`` of every window in a document, and a row without window at each one's end."""
    words = docs.select("id", "unnamed", "words", F.posexplode(F.concat("words", F.array(F.lit(None).cast("string"))))
                        .alias("at", "word"))
    start = F.col("at") - F.col("offset")
    here = ((_token(F.col("word")) == F.col("token")) & (start >= 0) & (start + F.col("length") <= F.size("words"))
            & (_lowered(F.slice("words", start + 1, F.col("length"))) == F.col("window")))
    return (words.join(F.broadcast(windows), here, "left").filter("window is not null or word is null")
            .select("id", "unnamed", F.when(F.col("window").isNull(), F.col("at")).alias("end"), start.alias("start"),
                    "length", "window"))


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text", width: int = WIDTH) -> DataFrame:
    """One row per document: ``(id_col, n_words, n_hit, items)``.

    ``n_hit`` counts the words inside any occurrence of a benchmark window and
    ``items`` lists the items with such windows, as sorted strings.  A null,
    empty or wordless text has no words and no hits.  Rows that share an id
    are one document: repeated rows give one row; each row without an id is a
    document of its own.  An empty benchmark, or
    items without words, match nothing.  Only the named columns are read.
    """
    checkpoint_root(docs.sparkSession)
    windows, items = benchmark_windows(docs, benchmark, text_col, item_col, item_text_col, width)
    size = windows.agg(F.coalesce(F.sum(F.octet_length("window") + 64), F.lit(0))).first()[0]
    parts = size // PART_BYTES + 1
    own = docs.select(F.col(f"`{id_col}`").alias("id"), words_of(F.col(f"`{text_col}`")).alias("words")) \
        .withColumn("unnamed", F.when(F.col("id").isNull(), F.monotonically_increasing_id()))
    found = None
    for part in range(parts):
        one = _occurrences(own, windows.filter(F.pmod("token", F.lit(parts)) == part) if parts > 1 else windows)
        found = one if found is None else found.unionByName(one)
    spans = F.sort_array(F.collect_set(F.when(F.col("window").isNotNull(), F.struct(
        F.col("start"), (F.col("start") + F.col("length")).alias("stop")))))
    covered = F.aggregate("spans", F.struct(F.lit(0).alias("hit"), F.lit(0).alias("upto")), lambda a, s: F.struct(
        (a["hit"] + F.greatest(s["stop"] - F.greatest(s["start"], a["upto"]), F.lit(0))).alias("hit"),
        F.greatest(s["stop"], a["upto"]).alias("upto")), lambda a: a["hit"])
    per_doc = found.groupBy("id", "unnamed").agg(F.max("end").cast("long").alias("n_words"), spans.alias("spans"),
                                      F.collect_set("window").alias("windows")).checkpoint()
    named = (per_doc.filter("size(windows) > 0").select("id", "unnamed", F.explode("windows").alias("window"))
             .join(items, "window").groupBy("id", "unnamed").agg(F.sort_array(F.collect_set("item")).alias("items")))
    return per_doc.join(named.withColumnsRenamed({"id": "key", "unnamed": "row"}),
                        F.col("id").eqNullSafe(F.col("key")) & F.col("unnamed").eqNullSafe(F.col("row")), "left").select(
        F.col("id").alias(id_col), "n_words", covered.cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))

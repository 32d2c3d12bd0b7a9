"""The corpus operators applied to the tables of a corpus folder: functions of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm import bpe, decontamination, language_id, licenses, line_dedup, near_duplicates, quality, url_trust, \
    vector_search, warc, whitening
from fleetscope.session import checkpoint_root
from fleetscope.sources.tables import read_table

URL_RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"),
             ("net/fr/", "block")]
TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
GOOD_SCORE = 0.3


def _share(id_col: str, parts: int) -> F.Column:
    """A fixed pseudo-random part from 0 to parts - 1 for each id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % parts


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which pages a crawl may keep, by host rules and by trust spread over links."""
    return url_trust.judge(read_table(spark, root, "pages"), spark.createDataFrame(URL_RULES, "rule string, verdict string"))


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return near_duplicates.near_duplicates(read_table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned without the fourth of them that is held out."""
    docs = read_table(spark, root, "documents")
    held_out = _share("doc_id", 4) == 2
    model = language_id.train(docs.filter(~held_out))
    return docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       language_id.identify(F.col("text"), model).alias("p")).select("doc_id", "held_out", "p.*")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages inside documents: words covered and items found, per document."""
    found = decontamination.contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages as web archives and return what reading the archives back finds."""
    folder = warc.archive_folder(spark, "archives")
    files = warc.write_archives(warc.plan_records(read_table(spark, root, "pages"), "page_id", "url", "html"), folder)
    return warc.read_archives(files.checkpoint(), folder).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))


def _quality_model(measured: DataFrame, labels: DataFrame) -> quality.Discriminant:
    known = labels.select(F.col("doc_id"), F.col("quality").alias("label")).dropna().distinct()
    return quality.fit(measured.join(known, "doc_id"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from labels without the fifth that is held out."""
    checkpoint_root(spark)
    measured = read_table(spark, root, "documents").select("doc_id", quality.measure(F.col("text")).alias("values")) \
        .checkpoint()
    held_out = _share("doc_id", 5) == 0
    model = _quality_model(measured.filter(~held_out), read_table(spark, root, "labels"))
    return measured.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                           quality.score(F.col("values"), model).alias("score")) \
        .withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def _definition(spark: SparkSession, tokenizers: str | None) -> str:
    return bpe.read_definition(spark, os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER))


def document_tokens(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    definition = _definition(spark, tokenizers)
    ids = read_table(spark, root, "documents").select("doc_id", bpe.encode(F.col("text"), definition, spark).alias("ids"))
    return ids.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                      F.sha2("ids", 256).alias("ids_sha256"),
                      F.sha2(F.encode(bpe.decode(F.col("ids"), definition, spark), "UTF-8"), 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the token limit."""
    definition = _definition(spark, tokenizers)
    return read_table(spark, root, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        bpe.count_tokens(F.col("text"), definition, spark).alias("n_tokens")) \
        .withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest of all other vectors for every hundredth vector."""
    vectors = read_table(spark, root, "embeddings")
    return vector_search.top_k(vectors, vectors.filter(F.col("vec_id") % 100 == 0))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licences named or quoted in every document."""
    return read_table(spark, root, "documents").select("doc_id", licenses.licenses(F.col("text")).alias("licenses"))


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of every document without those that at least ten documents share, and a digest of what stays."""
    marked = line_dedup.keep_bitmaps(read_table(spark, root, "documents"), min_docs=10, keep_first=False)
    return marked.select("doc_id", "n_lines", "n_dropped",
                         F.sha2(line_dedup.kept_text("text", "keep"), 256).alias("kept_sha256"))


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The four strongest whitened components of every embedding."""
    return whitening.whiten(read_table(spark, root, "embeddings"))


# Stages of corpus preparation: (spark, docs, root) -> the documents that stay.

def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str, least_score: float = 0.5) -> DataFrame:
    """Drop documents whose language cannot be told; the languages are learned from the documents' own labels.

    Where no document has a label there is nothing to judge by, and all stay.
    """
    model = language_id.train(docs)
    if not model.languages:
        return docs
    return docs.filter(language_id.identify(F.col("text"), model)["score"] >= least_score)


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents scored below the quality threshold; learned from the labelled ones among them."""
    checkpoint_root(spark)
    labels = read_table(spark, root, "labels")
    labelled = docs.join(labels.dropna(subset=["quality"]).select("doc_id").distinct(), "doc_id", "left_semi")
    model = _quality_model(labelled.select("doc_id", quality.measure(F.col("text")).alias("values")), labels)
    return docs.filter(quality.score(quality.measure(F.col("text")), model) >= GOOD_SCORE)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate class.

    Documents without an id are compared like all others, and one of them is
    kept only where no document of its class has an id.
    """
    checkpoint_root(spark)
    # Spread over all integers, so that they do not meet the ids; stored, so that each row keeps its key.
    unnamed = docs.filter("doc_id is null").withColumn("row_key", F.xxhash64(F.monotonically_increasing_id())).checkpoint()
    keyed = docs.filter("doc_id is not null").withColumn("row_key", F.col("doc_id").cast("long")).unionByName(unnamed)
    classes = near_duplicates.near_duplicates(keyed, "row_key") \
        .join(unnamed.select("row_key", F.lit(True).alias("unnamed")), "row_key", "left")
    first = classes.groupBy("class_id").agg(F.min(F.struct(F.coalesce("unnamed", F.lit(False)), "row_key")).alias("first"))
    return keyed.join(first.select("first.row_key"), "row_key", "left_semi").dropDuplicates(["row_key"]) \
        .select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark passage; those without an id are told apart by their text."""
    key = F.coalesce(F.col("doc_id").cast("string"), F.sha2("text", 256))
    keyed = docs.withColumn("row_key", key)
    found = decontamination.contamination(keyed, read_table(spark, root, "benchmark"), "row_key")
    return keyed.join(found.filter("n_hit > 0").select("row_key"), "row_key", "left_anti").select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, root: str, tokenizers: str | None = None) -> DataFrame:
    """Documents as token ids, packed as little-endian unsigned 32-bit integers."""
    ids = bpe.encode(F.col("text"), _definition(spark, tokenizers), spark, cache_entries=160_000)
    return docs.select("doc_id", "lang", "source", ids.alias("token_ids")) \
        .withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))

"""The operators as jobs over a folder of corpus tables, with production parameters.

Each function takes the session and the folder, and returns one row per document,
vector or page with digests of what its operator made.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.llm.byte_pairs import encode_documents
from hourglass.llm.collocations import collocations
from hourglass.llm.embedding_links import embedding_links
from hourglass.llm.language_mixture import detect_languages, fit_languages
from hourglass.llm.near_duplicates import NearDuplicateRules, near_duplicate_groups
from hourglass.llm.phrase_index import contamination, find_passages, index_documents
from hourglass.llm.quality_ledger import passes, quality_ledger
from hourglass.llm.ranked_search import ranked_search
from hourglass.llm.repeated_spans import remove_repeated_spans
from hourglass.llm.sharding import assign_shards
from hourglass.llm.source_mix import mix_sources
from hourglass.llm.toxicity import fit_toxicity, score_toxicity
from hourglass.llm.url_filter import ALLOW, BLOCK, judge_urls

URL_RULES = (("org/", ALLOW), ("example.org/es/", BLOCK), ("example.org/en/1", BLOCK), ("com/fr/", ALLOW), ("com/de/", BLOCK))
TOXIC_FROM = 0.7


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept from training, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and linked group of every embedding at a cosine of 0.95 or more."""
    return embedding_links(_table(spark, folder, "embeddings"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a quarter of the labels is held out for measuring accuracy."""
    docs = _table(spark, folder, "documents")
    model = fit_languages(docs.where(~_held_out(4, 2)))
    found = detect_languages(docs.select("doc_id", "text"), model).select("others.doc_id", "language", "share", "mixture")
    return found.select("doc_id", _held_out(4, 2).alias("held_out"), F.col("language").alias("lang_pred"), F.col("share").alias("score"), "mixture")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document once strings of 100 bytes that start earlier are removed."""
    rest = remove_repeated_spans(_table(spark, folder, "documents").select("doc_id", "text"))
    size = F.octet_length("kept") + F.col("n_removed")
    return rest.select("others.doc_id", size.cast("long").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be crawled: by the longest fitting rule, else by what the rules teach."""
    judged = judge_urls(_table(spark, folder, "pages"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "blocked_score")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's tokens, and of the text they decode to."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    coded = encode_documents(_table(spark, folder, "documents").select("doc_id", "text"), vocabulary, with_ids=False)
    return coded.select("others.doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Forty shards of near equal size; equal texts share one."""
    dealt = assign_shards(_table(spark, folder, "documents"), shards=40)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out for measuring accuracy."""
    docs = _table(spark, folder, "documents")
    machine = fit_toxicity(docs, _table(spark, folder, "labels").where(~_held_out(3, 1)))
    scored = score_toxicity(docs, machine)
    return scored.select("doc_id", _held_out(3, 1).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document, over four-word shingles."""
    return near_duplicate_groups(_table(spark, folder, "documents"), NearDuplicateRules(shingle_words=4))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of the sources at weights 5, 2, 1 takes."""
    mixed = mix_sources(_table(spark, folder, "documents").select("doc_id", "source", "text"))
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.size") * F.col("mix.copies")).alias("taken"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements and failed quality rules of every document, and the current policy's verdict."""
    ledger = quality_ledger(_table(spark, folder, "documents"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", (~passes("base")).alias("base_failed"), passes("2026-2").alias("kept"), "failures"
    )


def item_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that fit each benchmark item best."""
    return ranked_search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), top=20)


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in runs of ten words of benchmark items, and in which items."""
    index = index_documents(_table(spark, folder, "documents"))
    found = contamination(index, find_passages(index, _table(spark, folder, "benchmark"), window=10))
    items = F.sha2(F.array_join("items", ","), 256).alias("items_sha256")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), items, (F.col("n_hit") > 0).alias("contaminated"))


def frequent_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest collocations of every language."""
    return collocations(_table(spark, folder, "documents"), top=2000)

"""From raw documents to training tokens, in five stages.

Each stage takes the session, the documents the stage before left, and the folder of
corpus tables. All but the last return the columns of the documents they got.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.llm.byte_pairs import encode_documents
from hourglass.llm.language_mixture import UNDETERMINED, detect_languages, fit_languages
from hourglass.llm.near_duplicates import drop_near_duplicates
from hourglass.llm.repeated_spans import remove_repeated_spans
from hourglass.llm.source_mix import mix_sources
from hourglass.plans.materialize import materialize


LEAST_KNOWN_SHARE = 0.3  # of the words; numbers and names belong to no language


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in one or several known languages. Learns from the documents that name theirs.

    All known languages of a text count together, so a mixture of them stays however even it
    is. A text goes when they explain too few of its words. All documents stay if none names
    its language.
    """
    model = fit_languages(docs)
    if not model.languages:
        return docs
    known = detect_languages(docs, model).where((F.col("language") != UNDETERMINED) & (F.col("known") >= LEAST_KNOWN_SHARE))
    return known.select(*(F.col("text") if c == "text" else F.col("others")[c].alias(c) for c in docs.columns))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near-equal documents, the one with the smallest doc_id."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that occur earlier; those with nothing left go.

    A character cut in the middle goes as a whole. `n_chars` is counted anew.
    """
    rest = remove_repeated_spans(docs).where((F.octet_length("kept") > 0) | (F.col("n_removed") == 0))
    kept = F.col("kept").cast("string")
    whole = F.replace(F.make_valid_utf8(kept), F.lit("\N{REPLACEMENT CHARACTER}"), F.lit(""))
    text = F.when(F.is_valid_utf8(kept), kept).otherwise(whole)
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return rest.select(*(new.get(c, F.col("others").getField(c) if c != "text" else text).alias(c) for c in docs.columns))


def mix_by_weight(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    mixed = mix_sources(docs).withColumn("mix", F.explode(F.array_repeat(F.lit(0), F.col("mix.copies").cast("int"))))
    return mixed.select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with digests of the ids and of the text they decode to."""
    coded = encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return coded.select("others.doc_id", "others.source", "ids", "n_tokens", "ids_sha256", "decoded_sha256")


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_by_weight),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; each result is a table before the next stage reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder))
    return docs

"""Every corpus job over a folder of small tables with odd rows. All texts, URLs and labels are made up."""

import random
import zlib

import pytest
from pyspark.sql import functions as F

from hourglass.llm import queries

from .corpora import corpus, near_copies, odd_texts, sentence

DOCUMENT_JOBS = {
    queries.document_languages: ["doc_id", "held_out", "lang_pred", "score", "mixture"],
    queries.repeated_passages: ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
    queries.encoded_documents: ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
    queries.document_shards: ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"],
    queries.document_toxicity: ["doc_id", "held_out", "score", "predicted"],
    queries.near_duplicates: ["doc_id", "n_shingles", "component_id", "kept"],
    queries.mixed_sources: ["doc_id", "size", "source_size", "target", "taken"],
    queries.quality_verdicts: ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failures"],
    queries.benchmark_passages: ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root, draw = str(tmp_path_factory.mktemp("corpus")), random.Random(31)
    texts = odd_texts() + near_copies(draw, 8, 4)
    docs = corpus(spark, texts)
    docs.write.parquet(f"{root}/documents.parquet")
    docs.select("doc_id", F.lit(1).alias("quality"), (F.col("doc_id") % 5 == 0).cast("int").alias("toxic")).write.parquet(f"{root}/labels.parquet")
    items = [None, "", "same text here", " ".join(texts[-1].split()[:20]), sentence(draw, 5)]
    spark.createDataFrame(list(enumerate(items)), "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    urls = [None, "", "no scheme", "http://", "https://a.example.org/es/1", *(f"https://h{i}.{'com/de' if i % 2 else 'org'}/{i}" for i in range(60)), "https://x.net/"]
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(f"{root}/pages.parquet")
    vectors = [None, [], [0.0] * 8, [float("nan")] * 8, *([draw.gauss(0, 1) for _ in range(8)] for _ in range(20))]
    spark.createDataFrame(list(enumerate(vectors + vectors[-3:])), "vec_id long, embedding array<float>").write.parquet(f"{root}/embeddings.parquet")
    return root


@pytest.mark.parametrize("job", DOCUMENT_JOBS, ids=lambda job: job.__name__)
def test_document_jobs_return_each_document_once(spark, folder, job):
    rows = job(spark, folder)
    assert rows.columns[: len(DOCUMENT_JOBS[job])] == DOCUMENT_JOBS[job]
    found = rows.collect()
    assert sorted(r.doc_id for r in found) == list(range(spark.read.parquet(f"{folder}/documents.parquet").count()))
    for column, folds, fold in (("lang_pred", 4, 2), ("predicted", 3, 1)):
        if column in rows.columns:
            assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % folds == fold) for r in found)


def test_other_jobs_take_odd_rows(spark, folder):
    verdicts = queries.page_verdicts(spark, folder).collect()
    assert len(verdicts) == 66 and {r.verdict for r in verdicts} <= {"allow", "block"}
    links = {r.vec_id: r for r in queries.embedding_duplicates(spark, folder).collect()}
    assert len(links) == 27 and [links[i].n_links for i in (0, 1, 2, 3, 23, 26)] == [0, 0, 0, 0, 1, 1]
    best = queries.item_search(spark, folder)
    assert best.columns == ["item_id", "rank", "doc_id", "score"] and best.where("item_id = 2 and rank = 1").count() == 1
    assert queries.frequent_phrases(spark, folder).columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]

"""Which documents the stages from raw documents to tokens keep."""

import random

from pyspark.sql import functions as F

from corpus_pipeline import STAGES, keep_known_languages, run

from .corpora import COLUMNS, corpus, near_copies, odd_texts, sentence


def test_corpus_keeps_mixed_texts_and_all_without_labels(spark):
    draw = random.Random(9)
    # "xa" and "xb" are invented languages of made-up words.
    made_up = {"xa": "zorvik plumdat krezzo wuffig", "xb": "quonnu iyyeta aomuu oeyya"}
    say = {x: lambda n, x=x: sentence(draw, n, x) for x in ("en", "fr")} | {x: lambda n, w=w: " ".join(draw.choices(w.split(), k=n)) for x, w in made_up.items()}
    rows = [(i, say[x](40), x, "s", 0) for i, x in enumerate([*say] * 30)]
    rows += [(500, " ".join(write(50) for write in say.values()), None, "s", 0), (501, "12 %%", None, "s", 0)]
    docs = spark.createDataFrame(rows, COLUMNS)
    assert {r.doc_id for r in keep_known_languages(spark, docs, "").collect()} == {r[0] for r in rows} - {501}
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert keep_known_languages(spark, unlabelled, "").count() == len(rows)


def test_texts_in_no_known_language_are_dropped(spark):
    draw = random.Random(13)
    rows = [(i, sentence(draw, 40, x), x, "s", 0) for i, x in enumerate(["en", "fr"] * 60)]
    # Made-up texts in Russian and Greek, and letters without meaning.
    strange = ["Вчера вечером мы долго гуляли вдоль тихой реки", "Το πρωί πίνουμε καφέ δίπλα στη θάλασσα", "xkq zzvw pqjx wvkk jjqz xxcv bnmq"]
    rows += [(500 + i, text, None, "s", 0) for i, text in enumerate(strange)]
    kept = keep_known_languages(spark, spark.createDataFrame(rows, COLUMNS), "")
    assert {r.doc_id for r in kept.collect()} == set(range(120))


def test_every_stage_takes_odd_texts(spark, scratch):
    texts = [*odd_texts()[:-1], "kept \N{REPLACEMENT CHARACTER} as it is", *near_copies(draw := random.Random(14), 3, 3), sentence(draw, 60)]
    corpus(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    tokens = run(spark, scratch)
    assert tokens.count() > 0 and tokens.where("n_tokens is null or ids is null").count() == 0
    unlabelled = corpus(spark, texts).withColumn("lang", F.lit(None).cast("string"))
    for _, stage in STAGES[:-1]:
        columns = unlabelled.columns
        unlabelled = stage(spark, unlabelled, scratch)
        assert unlabelled.columns == columns
    assert unlabelled.where(F.contains("text", F.lit("\N{REPLACEMENT CHARACTER} as it is"))).count() > 0

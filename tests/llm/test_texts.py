"""Languages, toxicity, quality, tokens, shards, mixes and URLs."""

import os
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hourglass.llm.byte_pairs import BytePairs, encode_documents
from hourglass.llm.language_mixture import detect_languages, fit_languages
from hourglass.llm.quality_ledger import ablations, passes, quality_ledger
from hourglass.llm.sharding import assign_shards, least_loaded
from hourglass.llm.source_mix import mix_sources
from hourglass.llm.toxicity import fit_toxicity, score_toxicity
from hourglass.llm.url_filter import judge_urls

from .corpora import COLUMNS, corpus, odd_texts, sentence

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_languages_and_mixtures(spark):
    draw = random.Random(1)
    rows = [(i, sentence(draw, 40, ("en", "fr")[i % 2]), ("en", "fr")[i % 2], "s", 0) for i in range(80)]
    model = fit_languages(spark.createDataFrame(rows, COLUMNS))
    mixed = sentence(draw, 300, "fr") + " " + sentence(draw, 100, "en")
    texts = [sentence(draw, 30, "en"), sentence(draw, 30, "fr"), mixed, None, "", "12 %%", "ЖЖ"]
    found = detect_languages(corpus(spark, texts, language="x"), model).select("others.doc_id", "language", "share", "mixture", "known").orderBy("doc_id").collect()
    assert [r.language for r in found[:6]] == ["en", "fr", "fr", "und", "und", "und"]
    assert found[6].language != "und"
    assert found[2].mixture["fr"] == pytest.approx(0.75, abs=0.05) and set(found[0].mixture) == {"en"}
    assert found[0].known > 0.9 and found[2].known > 0.9 and found[6].known < 0.1 and found[3].known == 0
    untaught = fit_languages(corpus(spark, texts).where(F.lit(False)))
    assert {r.language for r in detect_languages(corpus(spark, texts), untaught).collect()} == {"und"}


def test_rare_languages_are_learned_from_a_sample(spark):
    draw = random.Random(8)
    rows = [(i, sentence(draw, 20, "fr" if i % 1000 == 7 else "en"), "fr" if i % 1000 == 7 else "en", "s", 0) for i in range(4000)]
    model = fit_languages(spark.createDataFrame(rows, COLUMNS), most_documents=50)
    assert model.languages == ["en", "fr"]
    found = detect_languages(corpus(spark, [sentence(draw, 40, "fr")]), model).first()
    assert found.language == "fr"


def test_toxicity_learns_terms_that_matter_only_together(spark):
    draw = random.Random(2)
    # "blorks" and "zug" are made-up words; only both in one text make it toxic.
    rows, labels = [], []
    for i in range(1200):
        extra = [[], ["blorks"], ["zug"], ["blorks", "zug"]][i % 4]
        words = sentence(draw, 20).split() + extra
        draw.shuffle(words)
        rows.append((i, " ".join(words), "en", "s", 0))
        labels.append((i, 1, int(i % 4 == 3)))
    docs, marks = spark.createDataFrame(rows, COLUMNS), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    scores = {r.doc_id: r.score for r in score_toxicity(docs, fit_toxicity(docs, marks.where("doc_id < 800"))).collect()}
    held_out = range(800, 1200)
    assert sum((scores[i] >= 0.7) == (i % 4 == 3) for i in held_out) >= 0.97 * len(held_out)
    odd = corpus(spark, odd_texts())
    assert all(0 <= r.score <= 1 for r in score_toxicity(odd, fit_toxicity(odd, marks.where("toxic = 0"))).collect())


def test_toxicity_learns_pairs_that_no_sum_of_weights_explains(spark):
    draw = random.Random(12)
    # "blorks" and "zug" are made-up words; exactly one of them in a text makes it toxic.
    rows, labels = [], []
    for i in range(1200):
        words = sentence(draw, 20).split() + [[], ["blorks"], ["zug"], ["blorks", "zug"]][i % 4]
        draw.shuffle(words)
        rows.append((i, " ".join(words), "en", "s", 0))
        labels.append((i, int(i % 4 in (1, 2))))
    docs, marks = spark.createDataFrame(rows, COLUMNS), spark.createDataFrame(labels, "doc_id long, toxic int")
    machine = fit_toxicity(docs, marks.where("doc_id < 800"))
    right = {False: 0, True: 0}
    for additive in right:
        used = machine._replace(factors=machine.factors * (not additive))
        scores = {r.doc_id: r.score for r in score_toxicity(docs.where("doc_id >= 800"), used).collect()}
        right[additive] = sum((s >= 0.5) == (i % 4 in (1, 2)) for i, s in scores.items()) / len(scores)
    assert right[False] >= 0.97 and right[True] <= 0.8


def test_toxicity_scores_keep_the_share_of_all_labels(spark):
    draw = random.Random(10)
    docs = spark.createDataFrame([(i, sentence(draw, 20), "en", "s", 0) for i in range(1000)], COLUMNS)
    marks = spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(1000)], "doc_id long, toxic int")
    scores = [r.score for r in score_toxicity(docs, fit_toxicity(docs, marks, most_documents=160)).collect()]
    assert sum(scores) / len(scores) == pytest.approx(0.1, abs=0.03)


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeated = {i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines), len(lines) - len(set(lines)), len(repeated)


def test_quality_measurements_and_policies(spark):
    draw = random.Random(3)
    lines = [sentence(draw, 8) for _ in range(6)] + ["", " ", "é ü ñ #", "a b a b a b"]
    texts = ["\n".join(draw.choices(lines, k=draw.randint(1, 12))) for _ in range(60)] + odd_texts()
    ledger = quality_ledger(corpus(spark, texts, n_words="x"))
    rows = {r.doc_id: r for r in ledger.withColumn("kept", passes("base")).collect()}
    measured = [(r.n_words, r.word_chars, r.n_symbols, r.n_lines, r.n_dup_lines, r.n_repeat_words) for r in (rows[i] for i in range(len(texts)))]
    assert measured == [plain_measures(t) for t in texts]
    assert [rows[i].kept for i in range(len(texts))] == [m[0] >= 50 and 100 * m[5] <= 50 * m[0] for m in measured]
    few = {r.rule: r for r in ablations(ledger, "base").collect()}["few_words"]
    assert few.failed == sum(m[0] < 50 for m in measured)
    assert few.only_this == sum(m[0] < 50 and 100 * m[5] <= 50 * m[0] for m in measured)


def test_tokens_equal_the_tokenizers_library(spark):
    draw = random.Random(4)
    parts = ["a", "the", "ing", "é", "ß", " ", "  ", "\n", "\x1c", "\x85", "1", "½", "日本", "😀", "--", "====", "'s", "<|endoftext|>", "<|end", "​", "\r\n", "\0", "Th"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 40))) for _ in range(1500)]
    texts += ["a" * 3000, "=" * 1500, "abcde" * 500, "".join(draw.choices("etaoinshr", k=5000)), *odd_texts()]
    library = Tokenizer.from_file(VOCABULARY)
    rows = encode_documents(corpus(spark, texts, ids="x"), VOCABULARY).select("others.doc_id", "ids").collect()
    found = {r.doc_id: memoryview(bytes(r.ids)).cast("I").tolist() for r in rows}
    codec = BytePairs(open(VOCABULARY, encoding="utf-8").read())
    for i, text in enumerate(texts):
        assert found[i] == library.encode(text or "", add_special_tokens=False).ids
        assert "".join(codec.decode(found[i], block=7)) == (text or "")


def test_stream_emits_before_the_end_and_holds_a_bounded_buffer():
    codec = BytePairs(open(VOCABULARY, encoding="utf-8").read())
    taken = 0

    def chunks():
        nonlocal taken
        for _ in range(1000):
            taken += 1
            yield b"thinking"

    next(codec.stream(chunks()))
    assert taken * 8 <= 4 * codec.lookahead + 8


def test_shards_are_even_and_keep_equal_texts_together(spark):
    draw = random.Random(5)
    texts = [sentence(draw, draw.randint(5, 60)) for _ in range(1500)] + ["copy of one text"] * 300 + odd_texts()[:-1]
    rows = assign_shards(corpus(spark, texts, shard="x", size="y"), 8).collect()
    assert len(rows) == len(texts)
    shard, loads, slots = {}, Counter(), {}
    for r in rows:
        text = texts[r.doc_id] or ""
        assert (r.size, r.text_crc32) == (len(text.encode()) + 16, zlib.crc32(text.encode()))
        assert shard.setdefault(text, r.shard) == r.shard
        loads[r.shard] += r.size
        slots.setdefault(r.shard, []).append(r.slot)
    assert max(loads.values()) <= 1.02 * min(loads.values()) and len(loads) == 8
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert least_loaded([("a", 5), ("b", 4), ("c", 3), ("d", 2)], 2) == {"a": 0, "b": 1, "c": 1, "d": 0}


def fair_targets(sizes, weights):
    total, targets, open_ = sum(sizes), {}, set(range(len(sizes)))
    while open_:
        left, weight = total - sum(targets.values()), sum(weights[i] for i in open_)
        full = {i for i in open_ if left * weights[i] / weight >= 3 * sizes[i]}
        if not full:
            return targets | {i: left * weights[i] / weight for i in open_}
        targets |= {i: 3.0 * sizes[i] for i in full}
        open_ -= full
    return targets


def test_mix_meets_its_targets(spark):
    draw = random.Random(6)
    sources = ["a", "b", "c", "d", "e", None]
    rows = [(i, sentence(draw, draw.randint(5, 40)), "en", sources[min(5, int(draw.expovariate(0.6)))], 0) for i in range(3000)]
    rows += [(5000, None, "en", "empty", 0), (5001, "", "en", "empty", 0), (5002, " \n", "en", "empty", 0)]
    mixed = mix_sources(spark.createDataFrame(rows, COLUMNS).withColumn("mixed", F.lit(1))).select("doc_id", "source", "mix.*").collect()
    names = ["a", "b", "c", "d", "e", "empty", None]
    sizes = [sum(r.size for r in mixed if r.source == s) for s in names]
    expected = fair_targets(sizes, [5, 2, 1, 5, 2, 1, 5])
    for k, name in enumerate(names):
        own = [r for r in mixed if r.source == name]
        assert all(r.target == pytest.approx(expected[k]) and r.source_size == sizes[k] for r in own)
        assert abs(sum(r.size * r.copies for r in own) - expected[k]) <= 20
        assert all(0 <= r.copies <= 3 for r in own) and len({r.copies for r in own}) <= 2
    assert len(mixed) == len(rows)


def test_urls_follow_rules_and_learn_the_rest(spark):
    rules = (("org/", "allow"), ("example.org/es/", "block"), ("com/de/", "block"))
    urls = [
        ("http://A.Example.ORG/es/1", "a.example.org", "/es/1", "example.org/es/", "block"),
        ("https://myexample.org/es/1?q=/x", "myexample.org", "/es/1", "org/", "allow"),
        ("https://x.com/de/?a=1#t", "x.com", "/de/", "com/de/", "block"),
        ("https://x.com/De/", "x.com", "/De/", None, None),
        ("https://x.org", "x.org", "", None, None),
        ("no scheme", "", "", None, None),
        (None, "", "", None, None),
        ("", "", "", None, None),
    ]
    more = [f"https://h{i}.{'com/de' if i % 2 else 'org/en'}/{i}" for i in range(300)] + [f"https://h{i}.net/{'de' if i % 2 else 'en'}/{i}" for i in range(40)]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate([u[0] for u in urls] + more)], "page_id long, url string").withColumn("verdict", F.lit("x"))
    found = {r.page_id: r for r in judge_urls(pages, rules, trees=3).collect()}
    assert len(found) == len(urls) + len(more)
    for i, (_, host, path, rule, verdict) in enumerate(urls):
        assert (found[i].host, found[i].path, found[i].rule) == (host, path, rule)
        assert found[i].verdict == verdict or verdict is None and found[i].verdict in ("allow", "block")
    assert {r.verdict for r in judge_urls(pages, ()).collect()} == {"allow"}
    # Under .net no rule fits; hosts and paths there look like the judged ones of their language.
    rules = (("com/", "block"), ("org/", "allow"))
    urls = [f"https://shop{i}.{'com' if i % 2 else 'org'}/{'item?id=' + str(i * 7919) + '&ref=9' if i % 2 else 'about/team'}" for i in range(400)]
    urls += [f"https://shop{i}.net/{'item?id=' + str(i * 7907) + '&ref=8' if i % 2 else 'about/team'}" for i in range(100)]
    judged = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules, trees=5).where("page_id >= 400").collect()
    assert {(r.page_id % 2, r.verdict) for r in judged} == {(0, "allow"), (1, "block")}


def test_empty_tables(spark):
    docs = corpus(spark, ["a"]).where(F.lit(False))
    assert quality_ledger(docs).count() == assign_shards(docs, 4).count() == mix_sources(docs).count() == encode_documents(docs, VOCABULARY).count() == 0
    assert judge_urls(spark.createDataFrame([], "page_id long, url string"), (("org/", "allow"),)).count() == 0

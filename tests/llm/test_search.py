"""Ranked search, benchmark passages and collocations against plain versions."""

import math
import random
import re
from collections import Counter
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from hourglass.llm.collocations import collocations, phrase_counts
from hourglass.llm.phrase_index import contamination, find_passages, index_documents
from hourglass.llm.ranked_search import ranked_search

from .corpora import corpus, near_copies, odd_texts, sentence

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def terms(text):
    return TERM.findall((text or "").translate(UPPER))


def sample_texts(seed):
    draw = random.Random(seed)
    texts = near_copies(draw, 12, 4) + odd_texts() + ["É é-A_b", "same text here"] * 30
    draw.shuffle(texts)
    return draw, texts


def queries_of(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")


def plain_search(texts, items, top):
    bags = [Counter(terms(t)) for t in texts]
    sizes = [sum(b.values()) for b in bags]
    count, length = sum(s > 0 for s in sizes), sum(sizes)
    df = Counter(t for b in bags for t in b)
    for item, text in enumerate(items):
        found = []
        for doc, bag in enumerate(bags):
            m = 75 + 25 * sizes[doc] * count // length
            gains = (math.floor(1000 * math.log((2 * count + 2) / (2 * df[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 12 * m)) for t in terms(text) if t in bag)
            found.append((-sum(gains), doc))
        yield from ((item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(found)[:top], 1) if score < 0)


def test_search_equals_scoring_every_document(spark):
    draw, texts = sample_texts(21)
    items = [sentence(draw, 12), "the THE the garden", "same", "nothingfits", None, "", "é b", *draw.sample([t for t in texts if t], 3)]
    docs, queries = corpus(spark, texts, score="x", bag="y"), queries_of(spark, items)
    found = ranked_search(docs, queries.union(queries), top=7)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == sorted(plain_search(texts, items, 7))
    assert ranked_search(docs.where("false"), queries).count() == ranked_search(docs, queries.where("false")).count() == 0


def plain_passages(texts, items, size):
    for doc, text in enumerate(texts):
        own, hit, found = terms(text), set(), set()
        for item, other in enumerate(items):
            sought = terms(other)
            for at in range(max(1, len(sought) - size + 1) if sought else 0):
                run = sought[at : at + size]
                for i in range(len(own) - len(run) + 1):
                    if own[i : i + len(run)] == run:
                        hit |= set(range(i, i + len(run)))
                        found.add(str(item))
        yield doc, len(own), len(hit), sorted(found)


def test_passages_equal_comparing_every_position(spark):
    draw, texts = sample_texts(22)
    texts = [t for t in texts if len(t or "") < 5000]
    planted = sentence(draw, 15)
    items = [planted, "same text", "ha ha ha", None, "", "É", sentence(draw, 12), *(" ".join(t.split()[5:30]) for t in draw.sample([t for t in texts if len(t or "") > 400], 3))]
    texts += [f"{sentence(draw, 9)}, {planted.upper()}! {sentence(draw, 4)} {planted}", planted[:40], "same", "text"]
    docs, queries = corpus(spark, texts, items="x"), queries_of(spark, items)
    index = index_documents(docs)
    found = contamination(index, find_passages(index, queries.union(queries), window=10))
    assert sorted(map(tuple, found.collect())) == list(plain_passages(texts, items, 10))
    nothing = contamination(index, find_passages(index, queries.where("false")))
    assert nothing.count() == len(texts) and nothing.agg(F.sum("n_hit")).first()[0] == 0
    assert index_documents(docs.where("false")).count() == 0


def test_passages_in_a_segment_of_many_words_and_terms(spark):
    texts = [" ".join(f"w{i}" for i in range(begin, begin + 30_000)) for begin in (0, 30_000)] + ["a b a b a b"]
    items = [" ".join(f"W{i}" for i in range(begin, begin + 12)) for begin in (5, 29_995, 59_000)] + ["a b"]
    index = index_documents(corpus(spark, texts).coalesce(1))
    assert index.count() == 1
    found = find_passages(index, queries_of(spark, items), window=10)
    assert sorted(map(tuple, found.collect())) == [(0, 0, 5, 17), (1, 2, 29_000, 29_012), (2, 3, 0, 6)]


def test_segments_are_read_one_at_a_time(spark):
    index = index_documents(corpus(spark, [f"{word} " * 500_000 for word in ("one", "two", "six")]).coalesce(1))
    stored = [pq.ParquetFile(unquote(urlparse(path).path)).metadata for path in index.inputFiles()]
    assert [file.row_group(i).num_rows for file in stored for i in range(file.num_row_groups)] == [1, 1, 1]


def test_passages_with_words_moved_apart(spark):
    texts = ["one x two y three", "three one two", "one two", "one x x x x two three", "", "two three", "one"]
    index = index_documents(corpus(spark, texts))
    queries = queries_of(spark, ["one two three"])
    assert find_passages(index, queries, window=3).count() == 0
    near = find_passages(index, queries, window=3, near=5).select("doc_id", "first_word", "end_word")
    assert sorted(map(tuple, near.collect())) == [(0, 0, 5), (1, 0, 3)]


def plain_collocations(rows, least, top, most=3):
    counts, totals = {}, Counter()
    for text, lang in rows:
        seen = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(UPPER)):
            own = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(own)
            seen.update(tuple(own[i : i + n]) for n in range(1, most + 1) for i in range(len(own) - n + 1))
    for lang, seen in counts.items():
        kept = []
        phrases = {p: a for p, a in seen.items() if len(p) > 1 and a >= least}
        covered = Counter()
        for phrase, a in phrases.items():
            for n in range(2, len(phrase)):
                for i in range(len(phrase) - n + 1):
                    covered[phrase[i : i + n]] = max(covered[phrase[i : i + n]], a)
        for phrase, a in phrases.items():
            score, _, left, right = min((1_000_000 * a * a // (seen[phrase[:k]] * seen[phrase[k:]]), k, seen[phrase[:k]], seen[phrase[k:]]) for k in range(1, len(phrase)))
            if 100 * covered[phrase] < 50 * a:
                kept.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:top], 1):
            yield lang, rank, phrase.decode(), -a, left, right, totals[lang], -score


def test_collocations_equal_plain_counts(spark):
    draw, texts = sample_texts(23)
    texts += [f"{sentence(draw, 3)} New  York\tCity, {draw.choice('ab')} é. {sentence(draw, 2)}; new york" for _ in range(60)]
    docs = corpus(spark, texts, words="x", n="y")
    plain = [(r.text, r.lang) for r in docs.collect()]
    found = collocations(docs, least=5, top=40)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == sorted(plain_collocations(plain, 5, 40))
    assert collocations(docs.where("false")).count() == 0


def test_counts_do_not_depend_on_the_memory_budget(spark):
    _, texts = sample_texts(24)
    docs = corpus(spark, texts)
    whole, small = (sorted(map(tuple, phrase_counts(docs, 3, 5, budget)[0].collect())) for budget in (1_000_000, 200))
    assert whole == small and len(whole) > 100

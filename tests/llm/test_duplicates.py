"""Near duplicates, repeated passages and linked embeddings against brute force."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from hourglass.llm.embedding_links import CapRules, embedding_links, nearest_filters, needed_filters
from hourglass.llm.grouping import components
from hourglass.llm.near_duplicates import NearDuplicateRules, drop_near_duplicates, near_duplicate_groups
from hourglass.llm.repeated_spans import remove_repeated_spans

from .corpora import corpus, near_copies, odd_texts, sentence


def smallest_reachable(count, links):
    roots = list(range(count))
    for _ in range(count):
        before = list(roots)
        for a, b in links:
            roots[a] = roots[b] = min(roots[a], roots[b])
        if roots == before:
            break
    return roots


@pytest.mark.parametrize("cell_rows", [2000, 5])
def test_near_duplicates_match_all_pairs(spark, cell_rows):
    texts = near_copies(random.Random(1), 12, 9) + odd_texts()[:-1]
    rules = NearDuplicateRules(cell_rows=cell_rows)
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    links = [(a, b) for b in range(len(sets)) for a in range(b) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = smallest_reachable(len(texts), links)
    docs = corpus(spark, texts, component_id="x", band="y")
    rows = {r.doc_id: r for r in near_duplicate_groups(docs, rules).collect()}
    assert [rows[i].component_id for i in range(len(texts))] == expected
    assert [rows[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert {r.doc_id for r in drop_near_duplicates(docs, rules).collect()} == set(expected)


def test_second_pass_alone_finds_every_link(spark):
    draw = random.Random(7)
    texts = []
    for _ in range(1500):
        words = [str(draw.randrange(10**6)) for _ in range(104)]
        texts += [" ".join(words), " ".join([*words[:93], *(str(draw.randrange(10**6)) for _ in range(11))])]
    found = {r.doc_id: r.component_id for r in near_duplicate_groups(corpus(spark, texts), NearDuplicateRules(nearest=0)).collect()}
    assert [found[i] for i in range(len(texts))] == [i - i % 2 for i in range(len(texts))]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 160)] + [(300, 200), (200, 250), (7, 7)]
    found = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == dict.fromkeys(range(41), 0) | dict.fromkeys(range(100, 160), 100) | dict.fromkeys((200, 250, 300), 200)


def strip_repeats(texts, size):
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - size + 1):
            piece = data[i : i + size]
            if piece in seen:
                gone[i : i + size] = True
            seen.add(piece)
        runs = int((gone & ~np.concatenate([[False], gone[:-1]])).sum()) if len(data) else 0
        out.append((bytes(np.frombuffer(data, np.uint8)[~gone]), int(gone.sum()), runs))
    return out


def test_repeated_spans_match_a_set_of_all_substrings(spark):
    draw = random.Random(2)
    shared = [sentence(draw, n) for n in (14, 25, 60)]
    texts = [" ".join(draw.choice([sentence(draw, 20), draw.choice(shared)]) for _ in range(4)) for _ in range(60)]
    texts += [shared[2][5:105], shared[2][5:104], "ab" * 300, "x" * 99, "x" * 100, "x" * 101, *odd_texts()]
    rows = remove_repeated_spans(corpus(spark, texts, kept="x", _key="y")).select("others.doc_id", "kept", "n_removed", "n_spans").collect()
    found = {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in rows}
    assert [found[i] for i in range(len(texts))] == strip_repeats(texts, 100)


def test_repeats_across_rows_with_one_or_no_id(spark):
    text = sentence(random.Random(4), 40)
    rows = [(1, text), (1, text), (2, text), (None, text)]
    found = remove_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).select("others.doc_id", "n_removed").collect()
    size = len(text.encode())
    assert sorted(map(tuple, found), key=str) == sorted([(1, 0), (1, 0), (2, size), (None, size)], key=str)


@pytest.mark.parametrize("cell_rows", [2000, 20])
def test_embedding_links_match_all_cosines(spark, cell_rows):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(40, 64))
    points = np.concatenate([np.repeat(centres[:8], 12, axis=0) + draw.normal(scale=0.1, size=(96, 64)), centres])
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    expected = smallest_reachable(len(points), np.argwhere(np.triu(linked, 1)).tolist())
    odd = [None, [0.0] * 64, [float("nan")] + [1.0] * 63, [None] + [1.0] * 63, [], [1.0, 2.0], [2.0, 4.0]]
    rows = [(i, p) for i, p in enumerate([*map(list, points.tolist()), *odd])]
    found = {r.vec_id: r for r in embedding_links(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), CapRules(cell_rows=cell_rows)).collect()}
    n = len(points)
    assert [found[i].n_links for i in range(n)] == (linked.sum(axis=1) - 1).tolist()
    assert [found[i].component_id for i in range(n)] == expected
    assert [found[n + k].n_links for k in range(len(odd))] == [0, 0, 0, 0, 0, 1, 1]
    assert found[n + 6].component_id == n + 5 and not found[n + 6].kept


@pytest.mark.parametrize("words", [20, 64, 200])
def test_linked_vectors_share_a_filter_in_tables_of_any_size(words):
    draw, rules, missed = np.random.default_rng(6), CapRules(), 0
    count = needed_filters(64, words, rules)
    for _ in range(500):
        one, other = np.linalg.qr(draw.normal(size=(64, 2)))[0].T
        near = 0.95 * one + (1 - 0.95**2) ** 0.5 * other
        missed += not set(nearest_filters(one, words, count)) & set(nearest_filters(near, words, count))
    assert missed <= 7


def test_empty_tables(spark):
    docs = corpus(spark, ["a"]).where(F.lit(False))
    assert near_duplicate_groups(docs).count() == 0
    assert remove_repeated_spans(docs).count() == 0
    assert embedding_links(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0

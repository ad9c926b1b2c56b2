"""Small corpora for the tests. All texts are made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = {
    "en": "the of and to in is that it was for with house garden river stone window light morning paper winter summer",
    "fr": "le la les des une dans pour que qui avec maison jardin rivière pierre fenêtre lumière matin papier hiver été",
}


def sentence(draw: random.Random, words: int, lang: str = "en") -> str:
    return " ".join(draw.choice(WORDS[lang].split()) + draw.choice(["", "", "", "s", "ing", "er"]) for _ in range(words))


def odd_texts() -> list[str | None]:
    """Null, empty and blank texts, one word, no letters, repeats, and a very long text."""
    draw = random.Random(3)
    return [None, "", " \t\n ", "word", "12 34 %% ##", "same text here", "same text here", "ha " * 400, "é" * 150, sentence(draw, 30_000)]


def corpus(spark: SparkSession, texts: list[str | None], **extra: str) -> DataFrame:
    """Documents 0, 1, 2, ... with these texts; `extra` columns may clash with names an operator uses."""
    rows = [(i, t, ("en", "fr", None)[i % 3], ("b", "a", None)[i % 3], len(t or "")) for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, COLUMNS)
    for name, value in extra.items():
        frame = frame.selectExpr("*", f"'{value}' as `{name}`")
    return frame


def near_copies(draw: random.Random, groups: int, copies: int) -> list[str]:
    """Groups of texts that differ in a few words, shuffled among single texts."""
    out = []
    for _ in range(groups):
        base = sentence(draw, draw.randint(40, 120)).split()
        for _ in range(copies):
            text = list(base)
            for _ in range(draw.randint(0, 4)):
                text[draw.randrange(len(text))] = sentence(draw, 1)
            out.append(" ".join(text))
        out.append(sentence(draw, 60))
    draw.shuffle(out)
    return out

import random
import re

import numpy as np
import pytest

from hirescope.llm import decontamination
from hirescope.llm.fm_index import FMIndex, sorted_suffixes

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id bigint, text string"


def expected(text, items, window=13):
    """Words, covered words and found items, by trying every place."""
    def split(x):
        return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), x or ""))

    words, found = split(text), set()
    hit = [False] * len(words)
    for item, passage in items:
        passage = split(passage)
        size = min(window, len(passage))
        for start in range(len(passage) - size + 1 if size else 0):
            for at in range(len(words) - size + 1):
                if words[at:at + size] == passage[start:start + size]:
                    hit[at:at + size] = [True] * size
                    found.add(str(item))
    return len(words), sum(hit), sorted(found)


def test_suffixes_are_sorted_within_their_runs():
    symbols = np.array([2, 1, 2, 1, 0, 1, 2, 1, 2, 1, 0, 2, 0])
    runs = [tuple(symbols[i:][: list(symbols[i:]).index(0)]) for i in range(len(symbols))]
    order = sorted_suffixes(symbols)
    assert [runs[i] for i in order] == sorted(runs)


def test_index_finds_every_occurrence():
    chance = np.random.default_rng(5)
    symbols = np.where(chance.random(600) < 0.1, 0, chance.integers(1, 4, 600))
    symbols[-1] = 0
    phrases = np.array([[0, 1, 2], [3, 3, 1], [0, 0, 2], [2, 2, 2]])
    phrase, position = FMIndex(symbols).search(phrases, (phrases > 0).sum(1))
    found = sorted(zip(phrase.tolist(), position.tolist()))
    assert found == sorted(
        (row, at) for row, p in enumerate(phrases) for at in range(600)
        if symbols[at:at + (p > 0).sum()].tolist() == p[p > 0].tolist())


@pytest.mark.parametrize("phrase_bytes", [1 << 20, 60])
def test_passages_equal_brute_force(spark, phrase_bytes):
    chance = random.Random(3)
    vocabulary = ["the", "Of", "été", "a1", "zz", "Ünder"]
    items = [(i, " ".join(chance.choices(vocabulary, k=chance.choice([1, 5, 14, 20])))) for i in range(6)]
    items += [(6, None), (7, ""), (8, "..."), (None, "only covers")]
    texts = [None, "", "?!", "ONLY, covers.", "the"]
    for _ in range(40):
        parts = chance.choices(vocabulary, k=30)
        parts.insert(chance.randrange(30), chance.choice(items[:6])[1].upper())
        texts.append("-".join(parts) if chance.random() < 0.3 else " ".join(parts))
    texts += texts[-3:]
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    rows = decontamination.judge(decontamination.find_passages(docs, benchmark, phrase_bytes=phrase_bytes)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words, hit, found = expected(texts[row.doc_id], items)
        assert (row.n_words, row.n_hit, row["items"]) == (words, hit, [x for x in found if x != "None"])
        for span in row.spans:
            assert len(WORD.findall(texts[row.doc_id][span.start:span.end].lower())) == span.end_word - span.start_word


def test_clean_keeps_other_columns_and_clean_documents(spark):
    passage = " ".join(f"w{i}" for i in range(20))
    docs = spark.createDataFrame(
        [(1, passage, 5, "a"), (2, "clean text", 6, None), (None, None, None, None), (4, passage + " filler" * 500, 7, "b")],
        "doc_id bigint, text string, n_words int, items string")
    benchmark = spark.createDataFrame([(1, passage)], "item_id bigint, text string")
    kept = decontamination.clean(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(kept.select("doc_id", "n_words", "items").collect(), key=str) == sorted([(2, 6, None), (None, None, None), (4, 7, "b")], key=str)


def test_empty_tables(spark):
    docs, benchmark = spark.createDataFrame([], SCHEMA), spark.createDataFrame([], "item_id bigint, text string")
    assert decontamination.find_passages(docs, benchmark).count() == 0
    row = decontamination.judge(decontamination.find_passages(spark.createDataFrame([(1, "a b")], SCHEMA), benchmark)).first()
    assert (row.n_words, row.n_hit, row.contaminated) == (2, 0, False)

"""Hand-worked weights of the toxicity model, and odd inputs."""

import math

import pytest
from pyspark.sql import functions as F

from hirescope.llm import toxicity

COUNTED = "expression bigint, before bigint, word bigint, ordinary bigint, toxic bigint, ordinary_next bigint, toxic_next bigint"
DOC = "doc_id bigint, text string, label int, total int, score string"


def evidence(ratio):
    return math.log(0.99 + 0.01 * ratio)


def test_weights_by_hand(spark):
    counted = spark.createDataFrame([
        (1, None, 1, 8, 0, 2, 1),        # a word of ordinary text
        (2, None, 2, 0, 5, 1, 1),        # an insult
        (3, None, 3, 1, 1, 3, 2),        # in one context of either class
        (4, 1, 2, 0, 4, None, None),     # a toxic pair
        (5, 3, 3, 3, 1, None, None),     # an ordinary pair
        (6, 1, 3, 1, 1, None, None),     # one text of either class
    ], COUNTED)
    weights = {row.expression: row.weight for row in toxicity.weigh(counted).collect()}
    # Words have 9 and 6 contexts, and are of 2 kinds in either class, 3 in all; so an unseen word has a quarter of 3 / 15.
    shared = {1: (7 + 3 / 4) / 15, 2: (4 + 3 / 4) / 15, 3: (1 + 3 / 4) / 15}
    assert sum(shared.values()) + 3 / 4 / 15 == pytest.approx(1)
    insult = (4 + 2 * shared[2]) / (2 * shared[2])
    toxic_2, ordinary_3 = (4 + 2 * shared[2]) / 6, 2 * shared[3] / 9
    assert weights == pytest.approx({
        1: evidence(2 * shared[1] / (7 + 2 * shared[1])),
        2: evidence(insult),
        4: evidence(insult * (3 + toxic_2) / toxic_2) - evidence(insult),
        5: evidence(3 * ordinary_3 / (2 + 3 * ordinary_3)),
    })


def test_discount_is_taken_off_counts_and_given_to_the_level_below(spark):
    # Three followers of one word, found 5, 2 and 1 times, and a fourth that never follows it.
    rows = [(5, 0.4), (2, 0.1), (1, 0.2), (0, 0.3)]
    found = spark.createDataFrame(rows, "count int, below double").select(
        toxicity.kneser_ney(F.col("count"), F.lit(8), F.lit(3), F.col("below")).alias("p")).collect()
    assert [row.p for row in found] == pytest.approx([(4 + 1.2) / 8, (1 + 0.3) / 8, 0.6 / 8, 0.9 / 8])
    assert sum(row.p for row in found) == pytest.approx(1)


def test_joined_weights_give_the_same_evidence_as_those_in_memory(spark, monkeypatch):
    # The insults are made up for the test.
    docs = spark.createDataFrame([(i, f"plain words {i % 7} " + ("you grumbok" if i % 2 else "and more"), i % 2, i, "") for i in range(60)], DOC)
    weights = toxicity.weigh(toxicity.count(docs, docs)).localCheckpoint()
    found = []
    for frequent in (1 << 22, 3, 0):
        monkeypatch.setattr(toxicity, "FREQUENT", frequent)
        model = toxicity.ToxicityModel.of(weights)
        assert len(model.frequent) <= frequent
        rows = toxicity.evidence(docs, model).orderBy("key").collect()
        found.append([x for row in rows for x in (row.words, row.pairs, row.length)])
    assert len(found[0]) == 3 * 14 and any(found[0][1::3])
    assert found[1] == pytest.approx(found[0], rel=1e-5) and found[2] == pytest.approx(found[0], rel=1e-5)


def test_counts_are_texts_that_hold_words_and_pairs(spark):
    docs = spark.createDataFrame([(1, "You fool you fool", 1, 0, ""), (2, "you", 0, 0, ""), (3, None, 1, 0, "")], DOC)
    counted = toxicity.count(docs, docs).collect()
    words = sorted((row.ordinary, row.toxic) for row in counted if row.word == row.expression)
    pairs = sorted((row.ordinary, row.toxic) for row in counted if row.word != row.expression)
    assert words == [(0, 0), (0, 1), (1, 2)]  # by the words before them: a text's start, fool, you
    assert pairs == [(0, 1), (0, 1), (1, 1)]  # fool you, you fool, and you at the start


def test_empty_tables_clashing_columns_and_copies(spark):
    empty = spark.createDataFrame([], DOC)
    model = toxicity.train(empty, empty)
    assert toxicity.score(empty, model).count() == 0
    # The insult is made up for the test.
    rows = [(i, f"plain words {i} " + ("grumbok" if i % 2 else "and more"), i % 2, i, "old") for i in range(200)]
    docs = spark.createDataFrame(rows, DOC)
    model = toxicity.train(docs, docs)
    asked = spark.createDataFrame([(1, "a grumbok", 0, 5, "old"), (1, "a grumbok", 0, 5, "old"), (None, "a grumbok", 0, 5, "old"),
                                   (4, None, 0, 6, "old"), (5, "", 0, 6, "old")], DOC)
    found = toxicity.score(asked, model)
    assert found.columns == asked.columns
    scores = [(row.total, row.score) for row in found.orderBy("total").collect()]
    assert [total for total, _ in scores] == [5, 5, 5, 6, 6]
    assert len({score for _, score in scores[:3]}) == 1 and scores[3][1] == scores[4][1] < 0.5 < scores[0][1]

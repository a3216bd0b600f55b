"""Language, quality and toxicity models on rows that they have not learned from."""

import random

import pyarrow as pa
import pytest

from hirescope.llm import language, quality, toxicity

SYLLABLES = {"xa": ["ka", "to", "mi", "ra", "nu"], "yo": ["sch", "ein", "ung", "ver", "ß"], "zu": ["ção", "lh", "eira", "nh", "ões"]}
DOC = "doc_id bigint, text string, lang string, score string"


def prose(chance, lang="xa", words=60):
    return " ".join("".join(chance.choices(SYLLABLES[lang], k=chance.randint(1, 4))) for _ in range(words))


ODD_TEXTS = [None, "", "  ", "1234 !?", "x" * 300_000]


@pytest.fixture(scope="module")
def chance():
    return random.Random(8)


def test_language_of_unseen_text(spark, chance):
    rows = [(i, prose(chance, lang), lang, "s") for i, lang in enumerate(["xa", "yo", "zu"] * 60)]
    model = language.train(spark.createDataFrame(rows + [(999, "no label", None, None), (998, None, "xa", None)], DOC))
    unseen = [(i, prose(chance, lang), lang, "s") for i, lang in enumerate(["xa", "yo", "zu"] * 20)]
    unseen += [(1000 + i, text, None, None) for i, text in enumerate(ODD_TEXTS)]
    found = {r.doc_id: r for r in language.identify(spark.createDataFrame(unseen, DOC), model).collect()}
    assert sum(found[i].lang_pred == lang for i, _, lang, _ in unseen if lang) >= 57
    for i in range(4):
        assert (found[1000 + i].lang_pred, found[1000 + i].score, found[1000 + i].rejected) == ("und", 0.0, True)
    kept = language.keep_identified(spark.createDataFrame(unseen, DOC), model)
    assert kept.columns == ["doc_id", "text", "lang", "score"]
    assert {r.doc_id for r in kept.collect()} >= set(range(55)) - {i for i in range(60) if found[i].rejected}


def test_prediction_does_not_depend_on_neighbouring_texts(chance):
    texts = [prose(chance, lang, 3) for lang in SYLLABLES] + ["a", ""]
    model = language.fit(pa.table({"label": ["xa", "yo"] * 20, "text": [prose(chance, x) for x in ["xa", "yo"] * 20]}))
    together = model.probabilities(pa.array(texts))
    for i, text in enumerate(texts):
        assert model.probabilities(pa.array([text]))[0] == pytest.approx(together[i], abs=1e-5)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", None, None)], DOC)
    labelled = spark.createDataFrame([], "doc_id bigint, label int")
    assert language.identify(docs, language.train(docs)).first().lang_pred == "und"
    assert 0 <= quality.score(docs, quality.train(docs, labelled)).first().score <= 1
    assert 0 <= toxicity.score(docs, toxicity.train(docs, labelled)).first().score <= 1


def accuracy(scored, truth, limit=0.5):
    found = {r.doc_id: r.score for r in scored.collect()}
    assert all(0 <= x <= 1 for x in found.values()) and len(found) == len(truth) + len(ODD_TEXTS)
    return sum((found[i] >= limit) == bool(label) for i, label in truth.items()) / len(truth)


def labelled_docs(spark, chance, spoil, count):
    """Half of the documents are spoiled; those have label 1."""
    rows = []
    for i in range(count):
        text = prose(chance, words=chance.choice([30, 200]))
        rows.append((i, spoil(text) if i % 2 else text, None, None))
    rows += [(count + i, text, None, None) for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, DOC), {i: i % 2 for i in range(count)}


def test_quality_of_unseen_text(spark, chance):
    def shout(text):
        return "*** ".join(text.upper().split())

    docs, truth = labelled_docs(spark, chance, shout, 240)
    labelled = spark.createDataFrame([(i, 1 - x) for i, x in truth.items()] + [(7, None), (5000, 1)], "doc_id bigint, label int")
    model = quality.train(docs, labelled)
    unseen, truth = labelled_docs(spark, chance, shout, 60)
    assert accuracy(quality.score(unseen, model), {i: 1 - x for i, x in truth.items()}) >= 0.9


def test_toxicity_of_unseen_text(spark, chance):
    def insult(text):  # the insults are made up for the test
        words = text.split()
        for _ in range(3):
            words.insert(chance.randrange(len(words)), chance.choice(["grumbok", "SNARFEL", "wozzler"]))
        return " ".join(words)

    docs, truth = labelled_docs(spark, chance, insult, 600)
    labelled = spark.createDataFrame([*truth.items(), (8, None), (5000, 1)], "doc_id bigint, label int")
    model = toxicity.train(docs, labelled)
    unseen, truth = labelled_docs(spark, chance, insult, 60)
    assert accuracy(toxicity.score(unseen, model), truth) >= 0.9

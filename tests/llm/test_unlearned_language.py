"""Text in a language that the model has not learned."""

import random

import duckdb
import pyarrow as pa
import pytest

from hirescope.llm import language


@pytest.mark.parametrize("left_out", ["de", "en", "fr"])
def test_most_is_rejected_and_learned_languages_stay(sf001, left_out):
    rows = duckdb.sql(f"SELECT lang, text FROM '{sf001}/documents.parquet' WHERE lang IS NOT NULL AND text != '' ORDER BY doc_id").fetchall()
    random.Random(3).shuffle(rows)
    learned = [row for row in rows if row[0] != left_out]
    taught, unseen = learned[: len(learned) * 2 // 3], learned[len(learned) * 2 // 3 :]
    model = language.fit(pa.table({"label": [lang for lang, _ in taught], "text": [text for _, text in taught]}))
    rejected = lambda texts: (model.probabilities(pa.array(texts)).max(1) < model.least).mean()
    assert rejected([text for lang, text in rows if lang == left_out]) > 0.6
    assert rejected([text for _, text in unseen]) < 0.05

"""The corpus pipeline's stages, its last two on small made-up documents."""

import corpus_pipeline


def test_mixture_holds_the_replaced_text(spark):
    # The addresses are made up for the test.
    rows = [(i, f"write to person{i}@mail.example.org about item {i}", "en", "s", 1, 2) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, chosen_id int, _attempts int")
    replaced = corpus_pipeline.no_private_data(spark, docs, "").checkpoint()
    texts = {r.doc_id: r.text for r in replaced.collect()}
    mixed = corpus_pipeline.mixture(spark, replaced, "")
    assert mixed.columns == [*docs.columns, "domain", "tokens", "copies"]
    found = mixed.collect()
    assert 0 < len(found) < len(rows)
    assert all(r.text == texts[r.doc_id] and "mail.example.org" not in r.text and r.copies > 0 for r in found)


def test_all_stages_in_order(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    mixed = corpus_pipeline.run(spark, sf0001)
    assert mixed.columns == [*docs.columns, "domain", "tokens", "copies"]
    assert 0 < mixed.count() == mixed.select("doc_id").distinct().count()
    assert mixed.join(docs, "doc_id", "left_anti").isEmpty()

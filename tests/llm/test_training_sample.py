"""Which documents the text models learn from."""

from collections import Counter

from hirescope.llm.training import labelled_texts


def test_rare_labels_and_short_texts_are_drawn(spark):
    rows = [(i, "common", "text") for i in range(3000)] + [(5000 + i, "rare", "text") for i in range(3)]
    rows += [(6000 + i, "mostly long", "x" * 200 if i % 50 else "text") for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, label string, text string")
    found = labelled_texts(docs, docs, 20, most_bytes=100, each_label=True)
    assert Counter(found["label"].to_pylist()) == {"common": 20, "rare": 3, "mostly long": 20}
    assert len(labelled_texts(docs.where("doc_id >= 6000"), docs, 20, most_bytes=100)) == 20

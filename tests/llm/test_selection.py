"""Quality rules against a plain count, and the choice of text like trusted text."""

import math
import re
from collections import Counter

from hirescope.llm import selection as sel

WORDS = re.compile("[^\x20\x09-\x0D]+")


def figures(text):
    text = text or ""
    words = WORDS.findall(text)
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(runs)
    repeated = {i + step for i, run in enumerate(runs) if often[run] > 1 for step in range(3)}
    lines = [line for line in text.split("\n") if WORDS.search(line)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)


def test_figures_equal_a_plain_count(spark):
    texts = [None, "", " \n\t", "one", "a b", "a b c", "a a a", "a a a a", "a b c a b c", "x a b c y a b c a b z", "é 🙂é x #*$\n#*$\n\n#*$ \n \n",
             "same line\nsame line\r\nsame line\nother | <b>", "tab\tand\vmore\fspace\rhere " * 30, "the end of the end of the day " * 3000, "w" * 100_000]
    docs = spark.createDataFrame([(i, text, "x", 1) for i, text in enumerate(texts)] + [(5, "a b c", "y", 2), (None, "no id", "x", 3)], "doc_id bigint, text string, words string, n_words int")
    trusted = spark.createDataFrame([(12,), (13,), (999,)], "doc_id bigint")
    found = sorted((tuple(r)[:6] for r in sel.judge(docs, trusted).collect()), key=str)
    assert found == sorted([(i, *figures(text)) for i, text in [*enumerate(texts), (5, "a b c"), (None, "no id")]], key=str)


def test_likeness_is_the_mean_log_ratio(spark):
    docs = spark.createDataFrame([(1, "a b a"), (2, "a c")], "doc_id bigint, text string")
    model = sel.weights(docs, docs.where("doc_id = 1"))
    weights = model.first()["weights"]
    assert len(weights) == sel.BUCKETS
    # A text's last word, which has no next one, counts twice: "a" four times, three of them in trusted text.
    likeness = {r.doc_id: r.likeness for r in sel.figures(docs, model).collect()}
    ratio = lambda liked, seen: math.log((liked + 1) / (6 + sel.BUCKETS) / ((seen + 1) / (10 + sel.BUCKETS)))
    assert abs(likeness[1] / sel.UNIT - (3 * ratio(3, 4) + 3 * ratio(1, 1)) / 6) < 1e-5  # a; b, a b, b a


def test_unlike_text_is_dropped_and_clean_text_kept(spark):
    clean = lambda i: " ".join(f"word{(i * 7 + j * j) % 97}" for j in range(80))
    junk = lambda i: " ".join(f"word{(i * 7 + j * j) % 97}$$$" for j in range(80))
    rows = [(i, clean(i) if i % 5 else junk(i)) for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    judged = sel.judge(docs, docs.where("doc_id % 5 = 1").select("doc_id")).collect()
    assert not any(r.base_failed for r in judged)
    assert all(r.kept == (r.doc_id % 5 > 0) for r in judged)
    assert all(r.kept for r in sel.judge(docs, docs.limit(0)).collect())  # nothing is trusted
    assert sel.judge(docs.limit(0), docs).count() == 0

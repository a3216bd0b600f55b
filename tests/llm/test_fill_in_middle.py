"""Fill-in-the-middle text: cuts against a plain split, and an exact round trip."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from hirescope.llm import fill_in_middle as fim

LONG = "a line\n" * 30_000 + "\n" * 140_000 + "".join("x" * (i % 5) + "\n" for i in range(60_000)) + "end"


@pytest.mark.parametrize("text", ["", "\n", "one", "one\n", "é\n\nß", "\n\n\n", LONG, "x" * 65_535 + "\n", "x" * 65_536, "x" * 200_000 + "\ny"])
def test_cuts_stand_between_lines(text):
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    ends = np.cumsum([0] + [len(line.encode()) for line in lines])
    cuts = fim.Cuts(np.frombuffer(text.encode(), np.uint8))
    assert cuts.lines == len(lines)
    asked = range(len(ends)) if len(ends) < 100 else [*np.random.default_rng(1).integers(0, len(ends), 3000), 0, len(ends) - 1]
    assert [cuts.select(int(i)) for i in asked] == [ends[i] for i in asked]


def test_long_text_uses_every_kind_of_container():
    kinds = {type(x) for x in fim.Cuts(np.frombuffer(LONG.encode(), np.uint8)).containers}
    assert kinds == {fim.Array, fim.Bitmap, fim.Runs}


def expected(doc_id, text):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, _, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or any(marker in text for marker in fim.MARKERS):
        return text, "plain", len(lines), None, None
    a, b = sorted((h1 % (len(lines) + 1), h2 % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (lines[:a], lines[a:b], lines[b:]))
    if h4 % 100 < 50:
        return f"<S>{suffix}<P>{prefix}<M>{middle}", "spm", len(lines), len(prefix), len(middle)
    return f"<P>{prefix}<S>{suffix}<M>{middle}", "psm", len(lines), len(prefix), len(middle)


def test_texts_are_reordered_and_restored(spark):
    texts = [None, "", "\n", "one line", "é\nzwei\n\n🙂 drei\n", "holds <M> a marker\nx", "<P\n>S><\n<S\n>", "a\r\nb\r\nc", LONG] + ["".join(f"{i} {j}\n" for j in range(i)) for i in range(40)]
    rows = [(i if i != 3 else None, text, "clash", i) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[-1:], "doc_id bigint, text string, form string, n int")
    done = fim.reorder(docs, seed=7)
    back = done.select("*", fim.restored(F.col("reordered"), F.col("form")).alias("back")).collect()
    assert len(back) == len(rows) + 1
    assert {r.form for r in back} == {"plain", "psm", "spm"}
    for r in back:
        assert (r.reordered, r.form, r.n_lines, r.prefix_chars, r.middle_chars) == expected(r.doc_id, r.text)
        assert r.back == (r.text or "")
    assert {r.form for r in fim.reorder(docs, seed=7, percent=0).collect()} == {"plain"}
    assert fim.reorder(docs.limit(0), seed=7).count() == 0

"""Token counts, mixing, archive, neighbours and surrogates on small made-up rows."""

import hashlib
import os
import re
from base64 import b32encode

import numpy as np
import pytest

from hirescope.llm import archive, mixing, neighbours, privacy, tokens
from hirescope.session import new_run_folder
from pyspark.sql import functions as F


@pytest.mark.parametrize("rule,first", [("start", [2, 1]), ("end", [1, 2]), ("share", [1.5, 1.5])])
def test_crossing_tokens_are_allocated_by_rule(rule, first):
    # Tokens of 2, 4 and 2 bytes; the second one crosses the sections' border at 4.
    assert tokens.allocate(np.array([0, 2, 6, 8]), np.array([0, 4, 8]), rule).tolist() == first


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no vocabulary files")
@pytest.mark.parametrize("rule", tokens.RULES)
def test_section_tokens_add_up_to_the_whole_text(spark, rule):
    import base64
    import tiktoken

    with open(tokens.default_ranks(), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("all", pat_str=tokens.PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = [None, "", "\n", "one line", "é\n\n\n  two\nthree\n", "\n\nfirst <|endoftext|>", "word " * 5000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = tokens.count_by_section(docs, rule=rule).collect()
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.section)
        assert "".join(text[r.start:r.end] for r in own) == (text or "") if text else not own
        assert sum(r.tokens for r in own) == pytest.approx(len(encoding.encode_ordinary(text or "")))


def test_budgets_go_to_siblings_before_ancestors(spark):
    leaves = spark.createDataFrame(
        [("a", "x", 10), ("a", "y", 1000), ("b", "x", 1000), ("b", None, 1000)], "domain string, source string, tokens bigint")
    found = {(r.domain, r.source): r.given for r in mixing.budgets(leaves, ["domain", "source"], {}, 400, 0, 1).collect()}
    assert found == pytest.approx({("a", "x"): 10, ("a", "y"): 190, ("b", "x"): 100, ("b", None): 100})
    found = {(r.domain, r.source): r.given for r in mixing.budgets(leaves, ["domain", "source"], {"domain": {"a": 3.0}}, 1600, 0, 1).collect()}
    assert found == pytest.approx({("a", "x"): 10, ("a", "y"): 1000, ("b", "x"): 295, ("b", None): 295})


def test_mixture_fills_each_budget_from_whole_and_partial_epochs(spark):
    rows = [(i, "w " * (i % 7 + 1), "small" if i < 20 else "large") for i in range(400)] + [(900, None, "small"), (901, " ", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, copies string")
    levels = {"source": F.col("copies")}
    taken = mixing.mix(docs, levels, {}, total=600, epochs=4, seed=3)
    rows = taken.collect()
    assert sorted(rows) == sorted(mixing.mix(docs, levels, {}, total=600, epochs=4, seed=3).collect())
    for source in ("small", "large"):
        used = sum(r.tokens * r.copies for r in rows if r.source == source)
        assert 300 <= used < 307
    assert {r.copies for r in rows if r.source == "small"} == {3, 4}
    assert mixing.mix(docs.limit(0), levels, {}).count() == 0


def test_plan_of_a_mixture_grows_by_as_much_with_every_level(spark, capsys):
    def joins(levels):
        leaves = spark.createDataFrame([(*"abcdef"[:levels], 10)], [*(f"level_{i}" for i in range(levels)), "tokens"])
        mixing.budgets(leaves, leaves.columns[:-1], {}, None, 0.5, 1).explain()
        return capsys.readouterr().out.count("Join ")

    assert joins(5) - joins(4) == joins(3) - joins(2)
    docs = spark.createDataFrame([(1, "a b", "x", "y")], "doc_id bigint, text string, lang string, source string")
    mixing.mix(docs, {name: F.col(name) for name in ("lang", "source")}, {}).explain()
    assert capsys.readouterr().out.count("Join ") == 4  # both halves of the documents meet their leaf and their part


def test_archive_returns_exact_records(spark):
    html = [("<p>é</p>"), None, "", "<p>é</p>", "x" * 200_000, "<p>é</p>", "same"]
    pages = spark.createDataFrame([(10 - i, f"http://x/{i}\r\nHost: y" if i else None, text) for i, text in enumerate(html)], "page_id bigint, url string, html string")
    folder = new_run_folder(spark, "test")
    archive.write(pages, folder, least_bytes=1)
    assert spark.read.parquet(f"{folder}/payloads").count() == 4
    rows = {r.page_id: r for r in archive.read(spark, folder).collect()}
    assert len(rows) == len(html)
    for i, text in enumerate(html):
        row, payload = rows[10 - i], (text or "").encode()
        first = min(10 - j for j, other in enumerate(html) if (other or "") == (text or ""))
        revisit = bool(payload) and first != 10 - i
        assert (row.record_type, row.refers_to) == (("revisit", first) if revisit else ("response", None))
        assert row.payload_bytes == len(payload)
        assert row.payload_digest == b32encode(hashlib.sha1(payload).digest()).decode()
        head, _, body = bytes(row.record).partition(b"\r\n\r\n")
        body_size = int(re.search(rb"Content-Length: (\d+)", head)[1])
        assert body == (b"" if revisit else payload) + b"\r\n\r\n" and body_size == len(body) - 4
        assert b"\r\nHost" not in head


def test_neighbours_reach_wanted_recall(spark):
    chance = np.random.default_rng(4)
    vectors = chance.normal(size=(3000, 24)).astype(np.float32) + chance.normal(size=(30, 24)).astype(np.float32).repeat(100, 0)
    vectors[50] = vectors[7]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5001, [0.0] * 24), (5002, [None] + [1.0] * 23), (5003, [float("nan")] * 24), (5004, [float("inf")] * 24), (None, [1.0] * 24), (5005, [1.0, 2.0])]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>")
    found = neighbours.nearest(table, table.where("vec_id % 50 = 0"), k=10).collect()
    assert len(found) == 60 * 10
    products = vectors.astype(float) @ vectors.astype(float).T
    hits = 0
    for query in range(0, 3000, 50):
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 11))
        assert [r.vec_id for r in own] == [r.vec_id for r in sorted(own, key=lambda r: (-r.score, r.vec_id))]
        assert all(r.score == pytest.approx(products[query, r.vec_id], abs=1e-9) for r in own)
        best = [i for i in np.lexsort((np.arange(3000), -products[query])) if i != query][:10]
        hits += len({r.vec_id for r in own} & set(best))
    assert hits >= 0.9 * 600


# All personal data and secrets below are made up for the test.
PRIVATE = [
    "Mail jo.doe7@mail3.example.com or JO.DOE7@MAIL3.EXAMPLE.COM now",
    "call +1 (017) 555-7713, again 1 (017) 555-7713.",
    "card 4539 1488 0343 6467 and 4539148803436467, host 10.20.30.40",
    'token = "24be64439e3e49cf46b2d7c90f3602a3d0b907ff" id 123-45-6789',
    "Frau Erika Muster met Mr. John Smith; г-жа Анна Иванова",
]


def test_surrogates_keep_format_and_identity(spark):
    clean = "Version 1.2.3 of 2024-01-01 costs 12,000 at 10:30; see page 1234."
    rows = [(i, text, "s", i) for i, text in enumerate([*PRIVATE, clean, None, "", " ".join(PRIVATE * 200)])]
    docs = spark.createDataFrame(rows + rows[:1], "doc_id bigint, text string, replaced string, n int")
    done = privacy.replace_entities(docs, b"key")
    found = {r.doc_id: r.text for r in done.collect()}
    assert done.count() == len(rows) + 1
    assert [found[i] for i in (5, 6, 7)] == [clean, None, ""]
    secrets = [value for text in PRIVATE for _, value, _, _ in privacy.entities(text)]
    assert len(secrets) == 12
    for text in PRIVATE:
        for _, _, start, end in privacy.entities(text):
            assert not any(text[start:end] in (other or "") for other in found.values())
    lower, upper = re.findall(r"\S+@\S+", found[0])
    assert lower.upper() == upper and lower.endswith(".example.com")
    spaced, joined = re.search(r"card ([\d ]{19}) and (\d{16}),", found[2]).groups()
    assert spaced.replace(" ", "") == joined and privacy._luhn(joined) == 0
    assert re.search(r'token = "[0-9a-f]{40}" id \d{3}-\d\d-\d{4}$', found[3])
    assert re.match(r"Frau \w+ \w+ met Mr\. \w+ \w+; г-жа [А-я]+ [А-я]+$", found[4])
    assert found[8] == " ".join([found[i] for i in range(5)] * 200)


def test_clashing_surrogates_are_derived_anew(spark, monkeypatch):
    monkeypatch.setattr(privacy, "surrogate", lambda key, kind, value, attempt=0: str((int(value) // 2 + attempt * 7) % 50 + 100))
    entities = spark.createDataFrame([(i, "id", str(i)) for i in range(12)] + [(1, "id", "100")], "doc_id bigint, kind string, value string")
    attempts = {r.value: r.attempt for r in privacy.clashes(entities, b"").collect()}
    given = [privacy.surrogate(b"", "id", value, attempts.get(value, 0)) for value in [*map(str, range(12)), "100"]]
    assert len(set(given)) == len(given) and "100" not in given

import random
import re

import pytest

from hirescope.llm import near_duplicates as near
from hirescope.operators.components import connected_components

SCHEMA = "doc_id bigint, text string, component_id string"
WORD = re.compile("[^\x20\x09-\x0D]+")


def shingles(text, width):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def components(pairs, ids):
    """Smallest reachable id of each id, by following links until nothing changes."""
    low = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            if low[a] != low[b]:
                low[a] = low[b] = min(low[a], low[b])
                changed = True
    return low


def test_components_of_paths_stars_and_loops(spark):
    chance = random.Random(1)
    path = [(i, i + 1) for i in range(40)]
    pairs = path + [(100, i) for i in range(101, 130)] + [(205, 203), (203, 204), (204, 205), (300, 300)]
    chance.shuffle(pairs)
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(pairs, "a bigint, b bigint")).collect()}
    expected = components([p for p in pairs if p[0] != p[1]], {x for p in pairs for x in p})
    assert {**{i: i for i in expected}, **found} == expected


@pytest.mark.parametrize("width", [2, 5])
def test_groups_equal_brute_force(spark, monkeypatch, width):
    monkeypatch.setattr(near, "BLOCK_ROWS", 8)  # several blocks in small lists
    chance = random.Random(width)
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", " \t\n", "one", "ONE", "two words", "Two  words ", "x " * 50, "long " + " ".join(words * 20)]
    for _ in range(6):
        text = chance.choices(words, k=chance.choice([8, 60, 150]))
        texts.append(" ".join(text))
        for _ in range(12):  # each copy is changed a little more
            text = list(text)
            for _ in range(chance.choice([0, 1, 1, 2])):
                text[chance.randrange(len(text))] = chance.choice(words)
            texts.append(" ".join(text))
    rows = [(i * 3, text, "extra") for i, text in enumerate(texts)]
    rows += rows[5:8] + [(None, "one", "no id")]
    found = near.near_duplicates(spark.createDataFrame(rows, SCHEMA), width=width).collect()
    assert len(found) == len(rows)

    sets = {i: shingles(text, width) for i, text, _ in rows if i is not None}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    low = components(links, sets)
    assert any(low[i] != i for i in low)
    for row in found:
        if row.doc_id is None:
            assert row.component_id is None and row.kept
        else:
            assert (row.n_shingles, row.component_id, row.kept) == (len(sets[row.doc_id]), low[row.doc_id], low[row.doc_id] == row.doc_id)


def test_one_of_each_group_stays_with_its_columns(spark):
    text = " ".join(f"w{i}" for i in range(50))
    docs = spark.createDataFrame([(4, text, "a"), (2, text.upper(), "b"), (9, "other words stay here always", None), (None, text, None)], SCHEMA)
    kept = near.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {2, 9, None}


def test_empty_table(spark):
    assert near.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_wanted_texts_are_told_before_the_shuffle(spark, capsys):
    rows = spark.createDataFrame([(i, "text") for i in range(-500, 500)], "id bigint, text string")
    wanted = spark.createDataFrame([(i,) for i in [*range(-500, 500, 100), 7, 7, 99999]], "id bigint")
    found = near._among(rows, wanted)
    found.explain()
    plan = capsys.readouterr().out
    assert 0 < plan.index("SortMergeJoin") < plan.index("Exchange hashpartitioning(id") < plan.index("BroadcastHashJoin")
    assert sorted(r.id for r in found.collect()) == sorted([*range(-500, 500, 100), 7])
    assert near._among(rows, wanted.limit(0)).isEmpty()

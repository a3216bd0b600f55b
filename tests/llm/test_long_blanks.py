"""Tokens of texts with very long runs of whitespace."""

import base64
import os

import numpy as np
import pytest

from hirescope.llm import tokens

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no vocabulary files")


@pytest.fixture(scope="module")
def encoder():
    with open(tokens.default_ranks(), "rb") as lines:
        return tokens.Encoder({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


@pytest.mark.parametrize("blank", [" ", "\n", "　", " \n\t", "\r\n"])
@pytest.mark.parametrize("around", [("", ""), ("a", ""), ("", "word"), ("It's", "9 lives"), ("x \x1c", "\x1c y")])
def test_cut_runs_give_the_usual_tokens(encoder, blank, around):
    text = (blank * 12_000).join([*around, "end"])
    assert np.array_equal(encoder.encode(text), encoder.text.encode(text, disallowed_special=()))


def test_sections_beside_millions_of_blanks(spark):
    text = "One line\n" + " " * 5_000_000 + "two" + "\n" * 2_000_000 + "three"
    docs = spark.createDataFrame([(1, text)], "doc_id bigint, text string")
    found = {row.section: row.tokens for row in tokens.count_by_section(docs).where("tokens > 0 AND section < 2 OR section = 2000001").collect()}
    assert found[0] == 3 and found[1] > 1000  # One, line and the start of the blanks
    assert found[2_000_001] == 1

"""Token counts of a document's sections, from one encoding of the whole document.

Encoding sections by themselves would cut tokens that cross their borders.
Here the document is encoded once, each token is mapped to the bytes it
covers, and the sections' intervals are joined with the tokens'.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from hirescope.llm import text as t

#: How the rank files' vocabularies split text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Runs of whitespace (Unicode's White_Space) that are too long for the pattern's look-ahead.
LONG_BLANK = re.compile("[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]{10000,}")
RANK_FILE = "byte_bpe_50k.tiktoken"
RULES = ("start", "end", "share")


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


class Encoder:
    """A vocabulary whose tokens of a text are the usual ones, however long its runs of whitespace.

    The pattern makes one piece of such a run, but leaves its last character to
    the text that follows. Long runs are cut there and encoded by themselves.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.text = tiktoken.Encoding("text", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.piece = tiktoken.Encoding("piece", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        parts, start = [], 0
        for blank in LONG_BLANK.finditer(text):
            end = blank.end() - (blank.end() < len(text))
            parts += [self.text.encode_to_numpy(text[start : blank.start()], disallowed_special=()),
                      self.piece.encode_to_numpy(text[blank.start() : end], disallowed_special=())]
            start = end
        return np.concatenate([*parts, self.text.encode_to_numpy(text[start:], disallowed_special=())])


def sections(flat: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each line of each text, and each text's first line; an empty text has none."""
    breaks = np.flatnonzero(flat == 10) + 1
    starts = np.union1d(offsets[:-1][offsets[1:] > offsets[:-1]], breaks[breaks < len(flat)])
    return starts, np.searchsorted(starts, offsets)


def allocate(bounds: np.ndarray, edges: np.ndarray, rule: str) -> np.ndarray:
    """Tokens of each section between consecutive ``edges``; ``bounds`` are the tokens' borders.

    A token that crosses an edge goes to the section in which it starts or
    ends, or is shared out by bytes. Whatever the rule, counts add up to the
    number of tokens.
    """
    if rule == "start":
        return np.diff(np.searchsorted(bounds[:-1], edges)).astype(float)
    if rule == "end":
        return np.diff(np.searchsorted(bounds[1:], edges, "right")).astype(float)
    return np.diff(np.interp(edges, bounds, np.arange(len(bounds))))


def count_by_section(docs: DataFrame, rank_file: str | None = None, rule: str = "start") -> DataFrame:
    """doc_id, section (a line's number from 0), its first and end character, and its ``tokens``.

    A document with a null or empty text has no sections and no rows.
    ``rank_file`` is read here and sent to the executors; a vocabulary's size does not depend on the data.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    spark = docs.sparkSession
    with open(rank_file or default_ranks(), "rb") as lines:
        shared = spark.sparkContext.broadcast({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        sizes = np.zeros(max(shared.value.values()) + 1, np.int64)
        sizes[list(shared.value.values())] = [len(token) for token in shared.value]
        for batch in t.slices(batches):
            flat, offsets = t.utf8(batch.column("text"))
            starts, at = sections(flat, offsets)
            tokens = np.zeros(len(starts))
            for row, text in enumerate(batch.column("text").to_pylist()):
                if text:
                    bounds = np.concatenate([[0], np.cumsum(sizes[encoder.encode(text)])])
                    edges = np.append(starts[at[row] : at[row + 1]], offsets[row + 1]) - offsets[row]
                    tokens[at[row] : at[row + 1]] = allocate(bounds, edges, rule)
            characters = np.concatenate([[0], np.cumsum((flat & 0xC0) != 0x80)])
            document = np.repeat(np.arange(batch.num_rows), np.diff(at))
            ends = np.append(starts[1:], len(flat))
            origin = characters[offsets[document]]
            yield pa.RecordBatch.from_arrays([
                pc.take(batch.column("doc_id"), pa.array(document)), pa.array(np.arange(len(starts)) - at[document], pa.int32()),
                pa.array(characters[starts] - origin, pa.int32()), pa.array(characters[ends] - origin, pa.int32()), pa.array(tokens)],
                ["doc_id", "section", "start", "end", "tokens"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {id_type}, section int, start int, end int, tokens double")

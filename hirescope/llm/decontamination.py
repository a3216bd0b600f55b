"""Finding benchmark passages in documents with a full-text index per shard.

A shard is a slice of a partition's documents. Its index holds the runs of
words that occur in test phrases and are long enough to hold one; no other
words can be part of an occurrence. Test phrases are searched backwards
through the index, located, and merged into spans per document.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.llm import text as t
from hirescope.llm.fm_index import FMIndex

WINDOW_WORDS = 13
SHARD_BYTES = 4 << 20
#: Benchmark text whose phrases are sent to the executors at once; more text takes more passes.
PHRASE_BYTES = 2 << 20

_WORDS = t.word_bytes(letters_and_digits=True)


@dataclass
class Phrases:
    """Distinct windows of benchmark words, numbered by vocabulary, and their items."""

    vocabulary: np.ndarray  # sorted word hashes; a word's symbol is its place here + 1
    symbols: np.ndarray  # right-aligned matrix, one phrase a row
    lengths: np.ndarray
    phrase: np.ndarray  # pairs of phrase and item, sorted by phrase
    item: np.ndarray
    items: list[str | None]


def phrases(items: pa.Table, window: int = WINDOW_WORDS) -> Phrases:
    """Every ``window`` consecutive words of an item; an item of fewer words is one phrase."""
    flat, offsets = t.utf8(items.column("text").combine_chunks())
    hashes, _, _, at = t.words(flat, offsets, _WORDS)
    vocabulary, symbols = np.unique(hashes, return_inverse=True)
    counts = np.diff(at)
    windows = np.where(counts > 0, np.maximum(counts - window + 1, 1), 0)
    owner = np.repeat(np.arange(len(counts)), windows)
    start = at[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    length = np.minimum(counts[owner], window)
    place = start[:, None] + np.arange(window) - (window - length)[:, None]
    inside = place >= start[:, None]
    matrix = np.where(inside, symbols[np.where(inside, place, 0)] + 1, 0) if len(owner) else np.zeros((0, window), int)
    distinct, number = np.unique(matrix.astype(np.int32), axis=0, return_inverse=True)
    pairs = np.unique(np.stack([number.ravel(), owner], 1), axis=0)
    return Phrases(vocabulary, distinct, (distinct > 0).sum(1), pairs[:, 0], pairs[:, 1], items.column("item_id").cast(pa.string()).to_pylist())


def _occurrences(hashes: np.ndarray, at: np.ndarray, wanted: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """Phrase and first word of each occurrence in a shard's words."""
    none = np.zeros(0, np.int64)
    if not len(hashes) or not len(wanted.symbols):
        return none, none
    place = np.minimum(np.searchsorted(wanted.vocabulary, hashes), len(wanted.vocabulary) - 1)
    known = wanted.vocabulary[place] == hashes
    breaks = np.ones(len(hashes) + 1, bool)  # a run of known words starts here
    breaks[1:-1] = known[1:] != known[:-1]
    breaks[at] = True
    starts = np.flatnonzero(breaks)
    starts, sizes = starts[:-1], np.diff(starts)
    long = known[starts] & (sizes >= wanted.lengths.min())
    starts, sizes = starts[long], sizes[long]
    if not len(starts):
        return none, none
    ends = np.cumsum(sizes + 1)
    word = np.repeat(starts - (ends - sizes - 1), sizes + 1) + np.arange(ends[-1])
    symbols = place[np.minimum(word, len(place) - 1)] + 1
    symbols[ends - 1] = 0
    phrase, position = FMIndex(symbols).search(wanted.symbols, wanted.lengths)
    return phrase, word[position]


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, phrase_bytes: int = PHRASE_BYTES) -> DataFrame:
    """``docs`` with n_words, the merged spans that benchmark phrases cover, and the items found.

    ``spans`` holds character and word positions, ends exclusive; cutting the
    characters removes the passages. ``items`` are the found items' ids as
    text, sorted. Null and empty texts have no words; an item without words
    is never found, one without an id covers words but is not listed. Equal
    rows are judged alike. Columns named like the new ones are replaced.
    """
    benchmark = benchmark.select(F.col("item_id"), F.col("text"))
    total = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(total / phrase_bytes))
    found = docs
    for block in range(blocks):
        part = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        found = _one_pass(found, phrases(part, window), first=block == 0)
    return found


def _one_pass(docs: DataFrame, wanted: Phrases, first: bool) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        wanted = shared.value
        flat, offsets = t.utf8(batch.column("text"))
        hashes, starts, ends, at = t.words(flat, offsets, _WORDS)
        phrase, word = _occurrences(hashes, at, wanted)
        depth = np.zeros(len(hashes) + 1, np.int64)
        np.add.at(depth, word, 1)
        np.add.at(depth, word + wanted.lengths[phrase], -1)
        items = [set() for _ in range(batch.num_rows)]
        if not first:
            for row, (spans, earlier) in enumerate(zip(batch.column("spans").to_pylist(), batch.column("items").to_pylist())):
                items[row].update(earlier)
                for span in spans:
                    depth[at[row] + span["start_word"]] += 1
                    depth[at[row] + span["end_word"]] -= 1
        covered = np.cumsum(depth)[:-1] > 0
        begins, stops = covered.copy(), covered.copy()
        begins[1:] &= ~covered[:-1]
        stops[:-1] &= ~covered[1:]
        edges = at[1:-1][(at[1:-1] > 0) & (at[1:-1] < len(covered))]
        begins[edges], stops[edges - 1] = covered[edges], covered[edges - 1]
        begins, stops = np.flatnonzero(begins), np.flatnonzero(stops)
        document = np.searchsorted(at, begins, "right") - 1
        if len(phrase):
            seen = np.unique(np.stack([np.searchsorted(at, word, "right") - 1, phrase], 1), axis=0)
            low, high = np.searchsorted(wanted.phrase, seen[:, 1]), np.searchsorted(wanted.phrase, seen[:, 1], "right")
            for row, a, b in zip(seen[:, 0].tolist(), low.tolist(), high.tolist()):
                items[row].update(name for i in wanted.item[a:b] if (name := wanted.items[i]) is not None)
        characters = np.concatenate([[0], np.cumsum((flat & 0xC0) != 0x80)]) if len(begins) else np.zeros(1, np.int64)
        origin = characters[offsets[document]]
        columns = [characters[starts[begins]] - origin, characters[ends[stops]] - origin, begins - at[document], stops + 1 - at[document]]
        spans = pa.ListArray.from_arrays(
            pa.array(np.searchsorted(begins, at), pa.int32()),
            pa.StructArray.from_arrays([pa.array(x, pa.int32()) for x in columns], ["start", "end", "start_word", "end_word"]))
        return [pa.array(np.diff(at), pa.int64()), spans, pa.array([sorted(x) for x in items], pa.list_(pa.string()))]

    fields = "n_words bigint, spans array<struct<start: int, end: int, start_word: int, end_word: int>>, items array<string>"
    return t.with_columns(docs, fields, compute, most=SHARD_BYTES)


def judge(found: DataFrame) -> DataFrame:
    """Add n_hit, the words inside spans, and contaminated: at least a twentieth of the words."""
    hits = F.aggregate("spans", F.lit(0).cast("bigint"), lambda sum_, x: sum_ + x["end_word"] - x["start_word"])
    return found.withColumn("n_hit", hits).withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def clean(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with their own columns."""
    found = judge(find_passages(t.packed(docs), benchmark))
    return t.unpacked(found.where(~F.col("contaminated")), docs.columns)

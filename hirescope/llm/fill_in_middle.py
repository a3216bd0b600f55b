"""Fill-in-the-middle text: documents cut at two line borders, their parts reordered.

A text's possible cuts are kept as a compressed set of offsets: containers of
65,536 consecutive offsets each, as an array, a bitmap or runs, whichever is
smallest. The k-th cut is found by a search over the containers' cumulative
sizes and a selection within one container.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.llm import text as t

MARKERS = ("<P>", "<S>", "<M>")  # in front of the prefix, the suffix and the middle

SPAN = 1 << 16  # offsets of a container
BITMAP_BYTES = SPAN // 8


class Runs:
    """Stretches of consecutive offsets: each one's first, and how many offsets lie before it."""

    def __init__(self, first: np.ndarray, before: np.ndarray):
        self.first, self.before = first, before

    def select(self, rank: int) -> int:
        run = int(np.searchsorted(self.before, rank, "right")) - 1
        return int(self.first[run]) + rank - int(self.before[run])


class Bitmap:
    """A bit per offset, with the number of offsets before each byte."""

    def __init__(self, held: np.ndarray):
        self.bits = np.packbits(held, bitorder="little")
        self.before = np.cumsum(np.bitwise_count(self.bits), dtype=np.int32) - np.bitwise_count(self.bits)

    def select(self, rank: int) -> int:
        byte = int(np.searchsorted(self.before, rank, "right")) - 1
        bits = np.flatnonzero(np.unpackbits(self.bits[byte : byte + 1], bitorder="little"))
        return byte * 8 + int(bits[rank - self.before[byte]])


class Array:
    """The offsets themselves."""

    def __init__(self, offsets: np.ndarray):
        self.offsets = offsets.astype(np.uint16)

    def select(self, rank: int) -> int:
        return int(self.offsets[rank])


def container(held: np.ndarray) -> tuple[int, Runs | Bitmap | Array]:
    """How many offsets are held, and the smallest container of them."""
    offsets = np.flatnonzero(held)
    breaks = np.flatnonzero(np.diff(offsets) != 1) + 1
    array_bytes, run_bytes = 2 * len(offsets), 4 * (len(breaks) + 1)
    if run_bytes < min(array_bytes, BITMAP_BYTES):
        before = np.concatenate([[0], breaks])
        return len(offsets), Runs(offsets[before], before)
    return len(offsets), Array(offsets) if array_bytes <= BITMAP_BYTES else Bitmap(held)


class Cuts:
    """Where a text can be cut between lines: at its start, after each line break, and at its end."""

    def __init__(self, text: np.ndarray):
        """``text`` is UTF-8, as bytes."""
        self.spans, self.containers, sizes = [], [], []
        for start in range(0, len(text) + 1, SPAN):
            held = np.zeros(min(SPAN, len(text) + 1 - start), bool)
            held[start == 0 :] = text[max(start - 1, 0) : start + len(held) - 1] == 10
            held[0] |= start == 0
            held[-1] |= start + len(held) > len(text)
            if held.any():
                size, kept = container(held)
                self.spans.append(start)
                self.containers.append(kept)
                sizes.append(size)
        self.ends = np.cumsum(sizes)

    @property
    def lines(self) -> int:
        return int(self.ends[-1]) - 1

    def select(self, line: int) -> int:
        """The byte offset after the first ``line`` lines."""
        place = int(np.searchsorted(self.ends, line, "right"))
        before = int(self.ends[place - 1]) if place else 0
        return self.spans[place] + self.containers[place].select(line - before)


def _characters(text: np.ndarray) -> int:
    return int(np.count_nonzero(text & 0xC0 != 0x80))


def _draws(seed: int, doc_id: str | None) -> list[int]:
    digest = hashlib.sha256(f"{seed}:{doc_id or ''}".encode()).digest()
    return [int.from_bytes(digest[i : i + 4], "big") for i in range(0, 16, 4)]


def reorder(docs: DataFrame, seed: int, percent: int = 100, suffix_first_percent: int = 50, markers: tuple[str, str, str] = MARKERS) -> DataFrame:
    """``docs`` with ``reordered`` text, its ``form``, and ``n_lines``, ``prefix_chars`` and ``middle_chars`` of the original.

    Two cuts between lines, drawn from ``seed`` and the doc_id, part a text
    into prefix, middle and suffix. The form ``psm`` puts the suffix before
    the middle, ``spm`` puts it in front; in both, a marker precedes each part.
    ``percent`` of the documents are reordered, and ``suffix_first_percent`` of
    these as ``spm``. All others are ``plain``: their text stays as it is and
    the two lengths are null. So are null and empty texts, which become empty,
    and texts that hold a marker. Lines keep their breaks; any part may be
    empty. Rows without a doc_id draw alike. Repeated rows stay repeated, and
    columns of ``docs`` with the name of a new one are replaced.
    """
    p, s, m = marks = [marker.encode() for marker in markers]

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        flat, offsets = t.utf8(batch.column("text"))
        rows = []
        for doc_id, start, end in zip(batch.column("doc_id").cast(pa.string()).to_pylist(), offsets[:-1], offsets[1:]):
            text = flat[start:end]
            whole, cuts = text.tobytes(), Cuts(text)
            first, second, reordered, suffix_first = _draws(seed, doc_id)
            if not whole or reordered % 100 >= percent or any(marker in whole for marker in marks):
                rows.append((whole, "plain", cuts.lines, None, None))
                continue
            a, b = (cuts.select(line) for line in sorted((first % (cuts.lines + 1), second % (cuts.lines + 1))))
            prefix, middle, suffix = whole[:a], whole[a:b], whole[b:]
            spm = suffix_first % 100 < suffix_first_percent
            parts = (s, suffix, p, prefix, m, middle) if spm else (p, prefix, s, suffix, m, middle)
            rows.append((b"".join(parts), "spm" if spm else "psm", cuts.lines, _characters(text[:a]), _characters(text[a:b])))
        reordered, *others = zip(*rows)
        kinds = (pa.string(), pa.int64(), pa.int64(), pa.int64())
        return [pa.array(reordered, pa.binary()).cast(pa.string()), *(pa.array(column, kind) for column, kind in zip(others, kinds))]

    return t.with_columns(docs, "reordered string, form string, n_lines bigint, prefix_chars bigint, middle_chars bigint", compute)


def restored(reordered: Column, form: Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The original text, from ``reordered`` and its ``form`` alone."""
    p, s, m = markers
    before = lambda text, marker: F.substring_index(text, marker, 1)
    after = lambda text, marker: F.substring_index(text, marker, -1)
    outer, middle = before(reordered, m), after(reordered, m)
    psm = F.concat(after(before(outer, s), p), middle, after(outer, s))
    spm = F.concat(after(outer, p), middle, after(before(outer, p), s))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(reordered)

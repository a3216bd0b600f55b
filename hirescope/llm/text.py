"""Documents of an Arrow batch as flat byte arrays, and their words as hashes.

A batch's texts lie one after the other in one buffer, so a whole slice of
documents is split into words and hashed by a few numpy passes, without a
Python object per word. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 19  # text handled at once; a longer document is handled alone, but hashed in pieces of this size

#: Separators of whitespace-delimited words: tab to carriage return, and space.
SPACES = (9, 10, 11, 12, 13, 32)

_RANDOM = np.random.default_rng(20240229)
_BYTE_VALUES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]  # A-Z hash as a-z
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes end to end, and each text's start (plus the end)."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    flat = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return flat[at[0] : at[-1]], at - at[0]


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``most`` bytes of text each, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def word_bytes(*, letters_and_digits: bool) -> np.ndarray:
    """Which bytes belong to words: ASCII letters, digits and all non-ASCII
    text, or else everything but whitespace."""
    inside = np.ones(256, bool)
    if letters_and_digits:
        inside[:128] = False
        inside[48:58] = inside[65:91] = inside[97:123] = True
    else:
        inside[list(SPACES)] = False
    return inside


def _power_table(base: int, size: int) -> np.ndarray:
    if base not in _powers:
        steps = np.full(SLICE_BYTES + 1, base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    if size <= len(_powers[base]):
        return _powers[base]
    steps = np.full(size, base, np.uint64)  # for a single word of this length, and not kept
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit hashes whose every bit depends on all bits of the values."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def words(flat: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end of every word, and each document's first word.

    Words that differ only in the case of A-Z have the same hash. ``inside``
    says which bytes belong to words; no word crosses a document's end.
    """
    found, start = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))], 0
    while start < len(flat):
        stop = min(start + SLICE_BYTES, len(flat))
        while stop < len(flat) and inside[flat[stop]]:  # to the end of the word
            more = np.flatnonzero(~inside[flat[stop : stop + SLICE_BYTES]])
            stop = stop + int(more[0]) if len(more) else min(stop + SLICE_BYTES, len(flat))
        ends = offsets[(offsets > start) & (offsets < stop)] - start
        hashes, first, last = _piece(flat[start:stop], ends, inside)
        found.append((hashes, first + start, last + start))
        start = stop
    hashes, starts, ends = (np.concatenate(part) for part in zip(*found))
    return hashes, starts, ends, np.searchsorted(starts, offsets)


def _piece(flat: np.ndarray, bounds: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, starts and ends of words, none of which crosses ``bounds``."""
    member = inside[flat]
    first = member.copy()
    first[1:] &= ~member[:-1]
    last = member.copy()
    last[:-1] &= ~member[1:]
    first[bounds] = member[bounds]
    last[bounds - 1] = member[bounds - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    sums = np.zeros(len(flat) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[flat] * _power_table(_BASE, len(flat))[: len(flat)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _power_table(_INVERSE, len(flat))[starts]), starts, ends


def per_document(reduce: np.ufunc, values: np.ndarray, offsets: np.ndarray, empty: float = 0) -> np.ndarray:
    """``reduce`` over each document's run of values; ``empty`` where it has none."""
    out = np.full((len(offsets) - 1, *values.shape[1:]), empty, values.dtype)
    full = np.flatnonzero(offsets[1:] > offsets[:-1])
    if len(full):
        out[full] = reduce.reduceat(values[: offsets[-1]], offsets[:-1][full], axis=0)
    return out


def with_columns(docs: DataFrame, fields: str, compute: Callable[[pa.RecordBatch], list[pa.Array]], most: int = SLICE_BYTES, without: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` plus the columns of the DDL ``fields``, computed slice by slice.

    ``compute`` takes a slice's record batch and returns one array per field.
    A column of ``docs`` that has the name of a new one is replaced; those
    named in ``without`` are read by ``compute`` and left out of the result.
    """
    added = StructType.fromDDL(fields)
    names = {field.name.lower() for field in added} | set(without)
    kept = [name for name in docs.columns if name.lower() not in names]
    schema = StructType([docs.schema[name] for name in kept] + added.fields)  # compute still sees the replaced ones

    def run(batches):
        for batch in slices(batches, most=most):
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in kept), *compute(batch)], schema.names)

    return docs.mapInArrow(run, schema)


def packed(docs: DataFrame) -> DataFrame:
    """The text, and all other columns in one struct, so that no new column can clash with them."""
    return docs.select("text", F.struct(*(F.col(f"`{name}`") for name in docs.columns if name != "text")).alias("row"))


def unpacked(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The columns that ``packed`` put together."""
    return docs.select(*(F.col("text") if name == "text" else F.col("row").getField(name).alias(name) for name in columns))

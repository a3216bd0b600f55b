"""Near duplicates: an inverted join of MinHash signature coordinates.

Documents are posted under their signatures' (coordinate, value) pairs. Two
documents over the similarity limit agree on most coordinates, so they meet
even if each is posted only under its rarest pairs. Pairs that meet and agree
often enough are confirmed on their full shingle sets.

Documents with equal sets form a class, of which one represents the others.
In a posting list each representative is first compared with the list's
smallest one only, which joins groups of many copies in linear work. Lists that
still hold several components are searched for links between them. The long
ones, under values that many unlike texts share, are first split by a second
value: texts that agree often enough have another one in common. The signatures
of different components' members are then compared in blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.llm import text as t
from hirescope.operators.components import checkpointed, connected_components

COORDINATES = 32
#: Coordinates on which a pair has to agree to be confirmed. A pair of
#: similarity 0.8 agrees on fewer with a probability of about 2 in 100,000.
LEAST_MATCHES = 16
BLOCK_ROWS = 4096
#: Bits that tell which texts are wanted, before these are shuffled.
ID_BITS = 1 << 24

_WORDS = t.word_bytes(letters_and_digits=False)
_SHINGLE_BYTES = 5
_MULTIPLIERS = np.random.default_rng(1301).integers(0, 1 << 31, COORDINATES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = np.random.default_rng(1303).integers(0, 1 << 32, COORDINATES, dtype=np.uint32)


def shingle_sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles of ``width`` words as sorted 40-bit hashes, end to end, and their starts.

    A text of fewer words has its whole sequence as its one shingle, one without words none.
    """
    flat, offsets = t.utf8(column)
    hashes, _, _, at = t.words(flat, offsets, _WORDS)
    counts = np.diff(at)
    sizes = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
    owner = np.repeat(np.arange(len(counts)), sizes)
    first = at[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    shingles = np.zeros(len(owner), np.uint64)
    for step in range(width):
        inside = first + step < at[owner + 1]
        shingles = np.where(inside, t.mixed(shingles * np.uint64(3) + hashes[np.minimum(first + step, len(hashes) - 1)]) if len(hashes) else shingles, shingles)
    # One sort orders all sets: the text's number is in front of the hash.
    keyed = np.sort(owner.astype(np.uint64) << np.uint64(40) | shingles >> np.uint64(24))
    keyed = keyed[np.concatenate([[True], keyed[1:] != keyed[:-1]])] if len(keyed) else keyed
    return keyed & np.uint64((1 << 40) - 1), np.searchsorted(keyed >> np.uint64(40), np.arange(len(counts) + 1, dtype=np.uint64))


def signatures(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, n_shingles, a digest of the shingle set, and its signature."""

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        shingles, at = shingle_sets(batch.column("text"), width)
        narrow = (shingles ^ shingles >> np.uint64(17)).astype(np.uint32)
        signature = np.empty((batch.num_rows, COORDINATES), np.uint32)
        for i in range(COORDINATES):
            signature[:, i] = t.per_document(np.minimum, narrow * _MULTIPLIERS[i] + _SHIFTS[i], at)
        digest = [t.per_document(np.add, t.mixed(shingles + np.uint64(salt)), at) for salt in (1, 2)]
        starts = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * COORDINATES)
        return [pa.array(np.diff(at), pa.int64()), *(pa.array(x.view(np.int64)) for x in digest),
                pa.ListArray.from_arrays(starts, pa.array(signature.view(np.int32).ravel()))]

    fields = "n_shingles bigint, digest_1 bigint, digest_2 bigint, signature array<int>"
    return t.with_columns(docs.select("doc_id", "text"), fields, compute, without=("text",))


def _matrix(column: pa.Array) -> np.ndarray:
    """A row per signature."""
    return column.flatten().to_numpy().reshape(-1, COORDINATES)


def _packed_sets(column: pa.Array, width: int) -> pa.Array:
    shingles, at = shingle_sets(column, width)
    packed = np.ascontiguousarray(shingles.view(np.uint8).reshape(-1, 8)[:, :_SHINGLE_BYTES])
    return pa.Array.from_buffers(pa.large_binary(), len(column), [None, pa.py_buffer(at.astype(np.int64) * _SHINGLE_BYTES), pa.py_buffer(packed)]).cast(pa.binary())


def _unpacked(packed: bytes) -> np.ndarray:
    wide = np.zeros((len(packed) // _SHINGLE_BYTES, 8), np.uint8)
    wide[:, :_SHINGLE_BYTES] = np.frombuffer(packed, np.uint8).reshape(-1, _SHINGLE_BYTES)
    return wide.view(np.uint64).ravel()


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets' intersection is at least ``percent`` of their union."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = np.concatenate([a, b])
    both.sort(kind="stable")
    common = int((both[1:] == both[:-1]).sum())
    return 100 * common >= percent * (len(both) - common)


def _shared_values(classes: DataFrame) -> DataFrame:
    """``id`` and ``lists``: the coordinate values that each class shares with others, rarest first."""
    values = classes.select("id", F.posexplode("signature").alias("coordinate", "value"))
    values = values.select("id", (F.col("value").cast("bigint") * COORDINATES + F.col("coordinate")).alias("list"))
    shared = values.groupBy("list").agg(F.count("*").alias("size")).where("size > 1")
    ranked = values.join(shared, "list").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("size", "list"))).alias("lists"))
    return ranked.where(F.size("lists") >= LEAST_MATCHES).select("id", F.col("lists.list").alias("lists"))


def _rarest(lists: Column, matches: int) -> Column:
    """As many of the rarest values as two classes need to have one in common if they agree on ``matches`` of all."""
    return F.slice(lists, F.lit(1), F.greatest(F.size(lists) - (matches - 1), F.lit(0)))


def _split(placed: DataFrame, values: DataFrame) -> DataFrame:
    """Rows of long lists (list, id, component), each under its list's value and one of its rarest others."""
    others = placed.join(values, "id").withColumn("others", F.array_remove("lists", F.col("list")))
    pairs = others.select("list", "id", "component", F.explode(_rarest(F.col("others"), LEAST_MATCHES - 1)).alias("second"))
    return pairs.select(F.xxhash64(F.least("list", "second"), F.greatest("list", "second")).alias("list"), "id", "component").distinct()


def _may_be_similar(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], percent: int) -> np.ndarray:
    """Where two rows of (set sizes, signatures) agree on enough coordinates and are alike in size."""
    same = (a[1] == b[1]).sum(1) >= LEAST_MATCHES
    return same & (100 * np.minimum(a[0], b[0]) >= percent * np.maximum(a[0], b[0]))


def _candidates(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that may be similar by their signatures."""
    for side in ("a", "b"):
        pairs = pairs.join(classes.select(F.col("id").alias(side), F.struct("n_shingles", "signature").alias(f"{side}_class")), side)

    def agree(batches):
        for batch in batches:
            sides = [(x.field("n_shingles").to_numpy(), _matrix(x.field("signature"))) for x in (batch.column("a_class"), batch.column("b_class"))]
            yield batch.select(["a", "b"]).filter(pa.array(_may_be_similar(*sides, percent)))

    id_type = pairs.schema["a"].dataType.simpleString()
    return pairs.select("a", "b", "a_class", "b_class").mapInArrow(agree, f"a {id_type}, b {id_type}")


def _among(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose ``id`` is one of ``ids``; few others are shuffled to find them.

    Each id sets one of ``ID_BITS`` bits, kept as numbers of 64 bits; so what
    every task gets has a bound that does not depend on the number of ids.
    """
    bit = F.pmod(F.xxhash64("id"), F.lit(ID_BITS))
    place, within = F.shiftright(bit, 6), F.pmod(bit, F.lit(64)).cast("int")
    bits = ids.select(place.alias("place"), within.alias("within")).groupBy("place").agg(F.bit_or(F.expr("shiftleft(1L, within)")).alias("bits"))
    found = rows.withColumn("place", place).join(F.broadcast(bits), "place").where(F.getbit("bits", within) == 1)
    # A semi join would be moved before the test of the bits.
    return found.select(*rows.columns).join(ids.distinct(), "id")


def _sets(docs: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """``id`` and packed shingle set of the documents with these ids."""
    texts = _among(docs.select(F.col("doc_id").alias("id"), "text"), ids)
    return t.with_columns(texts, "shingles binary", lambda batch: [_packed_sets(batch.column("text"), width)], without=("text",)).transform(checkpointed)


def _confirmed(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar."""
    sets = _sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("id")), width)
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("id").alias(side), F.col("shingles").alias(f"set_{side}")), side)

    def confirm(batches):
        for batch in batches:
            kept = [similar(_unpacked(a), _unpacked(b), percent) for a, b in zip(batch.column("set_a").to_pylist(), batch.column("set_b").to_pylist())]
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    id_type = pairs.schema["a"].dataType.simpleString()
    return pairs.select("a", "b", "set_a", "set_b").mapInArrow(confirm, f"a {id_type}, b {id_type}").transform(checkpointed)


def _joining(sets: list[bytes], components: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Rows whose sets are similar, as few as join what similar sets can join."""
    full = [_unpacked(x) for x in sets]
    sizes = np.array([len(x) for x in full])
    number = np.unique(np.concatenate(full), return_inverse=True)[1]
    starts, member = np.cumsum(sizes) - sizes, np.zeros(number.max() + 1, bool)
    found = []
    for row, start in enumerate(starts):
        own = number[start : start + sizes[row]]
        member[own] = True
        common = np.add.reduceat(member[number], starts, dtype=np.int64)
        member[own] = False
        for other in np.flatnonzero((100 * common >= percent * (sizes + sizes[row] - common)) & (components != components[row])):
            if components[other] != components[row]:
                found.append((row, int(other)))
                components[components == components[other]] = components[row]
    return found


def _several(placed: DataFrame) -> DataFrame:
    """``list`` and ``size`` of the lists that hold several components; of those with the same members, one."""
    lists = placed.groupBy("list").agg(
        F.count("*").alias("size"), F.min("component").alias("low"), F.max("component").alias("high"),
        F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("members"))
    return lists.where("low != high").groupBy("size", "low", "high", "members").agg(F.min("list").alias("list")).select("list", "size")


def _remaining_links(postings: DataFrame, values: DataFrame, components: DataFrame, classes: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Links that join different components within a posting list.

    First the signatures of a list's blocks are compared; then the full sets,
    in the same blocks, of those classes alone that may have a link.
    """
    placed = postings.join(components, "id", "left").select("list", "id", F.coalesce("component", "id").alias("component"))
    placed = placed.join(_several(placed), "list").transform(checkpointed)
    long = F.col("size") > BLOCK_ROWS
    placed = placed.where(~long).drop("size").union(_split(placed.where(long).drop("size"), values)).transform(checkpointed)
    lists = _several(placed)
    blocks = F.ceil(F.col("size") / BLOCK_ROWS).cast("int")
    rows = placed.join(lists.select("list", blocks.alias("blocks")), "list")
    rows = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rows = rows.select("list", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "id", "component")
    rows = rows.join(classes.select("id", "n_shingles", "signature"), "id")

    id_type = postings.schema["id"].dataType.simpleString()
    keys = ["list", "i", "j"]

    def linkable(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        sizes, signatures = table.column("n_shingles").to_numpy(), _matrix(table.column("signature").combine_chunks())
        block, component = table.column("block").to_numpy(), table.column("component").to_numpy()
        wanted = np.zeros(len(table), bool)
        for row in np.flatnonzero(block == key[1].as_py()):
            others = np.flatnonzero((block == key[2].as_py()) & (component != component[row]))
            if len(others):
                others = others[_may_be_similar((sizes[row], signatures[row]), (sizes[others], signatures[others]), percent)]
                wanted[others] = True
                wanted[row] |= len(others) > 0
        return table.select([*keys, "id", "component"]).filter(pa.array(wanted))

    def link(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        component = np.unique(table.column("component").to_numpy(), return_inverse=True)[1]
        found = np.array(_joining(table.column("shingles").to_pylist(), component, percent), np.int64).reshape(-1, 2)
        return pa.table({name: table.column("id").take(pa.array(found[:, i])) for i, name in enumerate(("a", "b"))})

    fields = f"list bigint, i int, j int, id {id_type}, component {id_type}"
    wanted = rows.groupBy(*keys).applyInArrow(linkable, fields).transform(checkpointed)
    full = wanted.join(_sets(docs, wanted.select("id"), width), "id")
    return full.groupBy(*keys).applyInArrow(link, f"a {id_type}, b {id_type}").transform(checkpointed)


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every document.

    Documents are linked whose distinct shingles of ``width`` words are
    common to at least ``percent`` percent of their union; words are what
    stands between whitespace, without regard to the case of A-Z. A component
    is named by its smallest doc_id, and that document is kept. A null, empty
    or blank text has no shingles and is linked with nothing. Repeated rows
    are alike and stay repeated; rows without a doc_id are never linked, have
    no component and are kept.
    """
    signed = signatures(docs, width).transform(checkpointed)
    linkable = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = linkable.groupBy("n_shingles", "digest_1", "digest_2").agg(F.min("doc_id").alias("id"), F.first("signature").alias("signature"))
    classes = classes.transform(checkpointed)
    values = _shared_values(classes).transform(checkpointed)
    postings = values.select("id", F.explode(_rarest(F.col("lists"), LEAST_MATCHES)).alias("list"))
    smallest = postings.groupBy("list").agg(F.min("id").alias("b"))
    pairs = postings.join(smallest, "list").where("id != b").select(F.col("id").alias("a"), "b").distinct()
    links = _confirmed(_candidates(pairs, classes, percent).transform(checkpointed), docs, width, percent)
    components = connected_components(links)
    missed = _remaining_links(postings, values, components, classes, docs, width, percent)
    if not missed.isEmpty():
        components = connected_components(links.union(missed))

    members = linkable.select("doc_id", "n_shingles", "digest_1", "digest_2").distinct().join(classes.drop("signature"), ["n_shingles", "digest_1", "digest_2"])
    members = members.join(components, "id", "left").groupBy("doc_id").agg(F.min(F.coalesce("component", "id")).alias("component_id"))
    placed = signed.join(members, "doc_id", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return placed.select("doc_id", "n_shingles", "component_id", (F.col("doc_id").isNull() | (F.col("doc_id") == F.col("component_id"))).alias("kept"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates, with its own columns."""
    dropped = near_duplicates(docs).where("NOT kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)

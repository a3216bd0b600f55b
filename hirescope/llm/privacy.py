"""Replacing personal data with surrogates of the same kind and format.

The same entity gets the same surrogate in every document and every way of
writing it, and two entities never share one: surrogates are derived from a
secret key and checked, over all documents, against each other and against
the entities that occur. Those that clash are derived anew. First and family
names have surrogates of their own, so a person stays the same person under
the full and the family name. A name is found after a title, and then wherever
else the document has it.
"""

from __future__ import annotations

import hashlib
import hmac
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.llm import text as t
from hirescope.operators.components import checkpointed

#: Overrides per document are sent to all executors up to this many rows, and joined beyond.
SENT_ROWS = 100_000

FEMALE_TITLES = ("Mrs", "Ms", "Miss", "Frau", "Mme", "Señora", "г-жа")
MALE_TITLES = ("Mr", "Herr", "Señor", "г-н")
#: First names by gender and script.
FIRST_NAMES = {
    ("female", "latin"): ("Ada", "Clara", "Elena", "Greta", "Irene", "Julia", "Laura", "Marta", "Nora", "Paula"),
    ("male", "latin"): ("Adam", "Bruno", "Carl", "David", "Emil", "Felix", "Hugo", "Leon", "Oscar", "Simon"),
    ("female", "cyrillic"): ("Анна", "Вера", "Дарья", "Елена", "Ирина", "Мария", "Нина", "Ольга"),
    ("male", "cyrillic"): ("Антон", "Борис", "Виктор", "Глеб", "Иван", "Олег", "Павел", "Роман"),
}
SYLLABLES = {
    "latin": ("ba", "del", "fo", "gar", "hen", "ko", "lin", "mar", "nor", "pel", "ros", "sta", "tor", "vel", "win", "zan"),
    "cyrillic": ("ба", "вол", "гор", "дем", "зин", "кор", "лес", "мар", "нов", "пет", "рож", "сол", "тар", "фед", "хар", "чер"),
}

ENTITY = re.compile(
    r"(?P<email>[\w.+-]+@[\w-]+(?:\.[\w-]+)*\.[^\W\d_]{2,})"
    r"|(?P<secret>\b(?=[0-9A-Fa-f]*[0-9])[0-9A-Fa-f]{32,128}\b|(?<=AKIA)[0-9A-Z]{16}\b|(?<=\bsk-)[0-9A-Za-z]{20,}|(?<=\bghp_)[0-9A-Za-z]{36}\b)"
    r"|(?P<address>(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d))"
    r"|(?P<card>(?<![\d-])\d(?:[ -]?\d){12,18}(?![\d-]))"
    r"|(?P<id>(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-]))"
    r"|(?P<phone>(?<![\w+])(?:\+[1-9]\d{7,14}|(?:\+\d{1,3}[ .-]?(?:\(0\)[ .-]?)?\d|0\d)(?:[ .-]\d{2}){4}"
    r"|(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,5}\)[ .-]?|\d{2,4}[ .-])\d{3,4}[ .-]?\d{3,4})(?!\w))"
    r"|\b(?P<title>" + "|".join(FEMALE_TITLES + MALE_TITLES) + r")\b\.? (?P<name>[^\W\d_a-zа-я][^\W\d_]+(?: [^\W\d_a-zа-я][^\W\d_]+)?)")
#: Every entity has a digit or follows a title, so texts without either are passed over.
HINT = r"[0-9@]|" + "|".join(FEMALE_TITLES + MALE_TITLES)


def entities(text: str) -> Iterator[tuple[str, str, int, int]]:
    """Kind, canonical value, start and end of each entity.

    The canonical value is the same for every way of writing an entity:
    digits alone for numbers, lower case for the rest. Names found after a
    title are found again without one: the full name, and each part of it
    unless the text also has that word in lower case.
    """
    found = list(_marked(text))
    names = {text[start:end]: kind for kind, _, start, end in found if kind.startswith("name:")}
    if names:
        found = sorted([*found, *_mentions(text, names, found)], key=lambda x: x[2])
    yield from found


def _mentions(text: str, names: dict[str, str], found: list[tuple[str, str, int, int]]) -> Iterator[tuple[str, str, int, int]]:
    """Further mentions of ``names`` (as written, with their kinds) outside of what was found."""
    known = {}
    for name, kind in names.items():
        *first, family = name.split(" ")
        for part, part_kind in ((family, kind), *((x, kind.replace("name:", "first:")) for x in first)):
            if not re.search(rf"\b{part.lower()}\b", text):
                known.setdefault(part, part_kind)
    known |= {name: kind for name, kind in names.items() if " " in name}
    if not known:
        return
    known = {name.upper(): kind for name, kind in known.items()} | known
    longest_first = "|".join(sorted(known, key=lambda x: (-len(x), x)))
    taken = iter([*((start, end) for _, _, start, end in found), (len(text) + 1, len(text) + 1)])
    start, end = next(taken)
    for match in re.finditer(rf"\b(?:{longest_first})\b", text):
        while end <= match.start():
            start, end = next(taken)
        if match.end() <= start:
            yield known[match[0]], match[0].lower(), *match.span()


def _marked(text: str) -> Iterator[tuple[str, str, int, int]]:
    """The entities that their form or a title before them tells."""
    for match in ENTITY.finditer(text):
        kind = match.lastgroup
        start, end = match.span(kind)
        value = match[kind]
        if kind == "name":
            kind += ":female" if match["title"] in FEMALE_TITLES else ":male"
            value = value.lower()
        elif kind in ("card", "id", "phone"):
            value = re.sub(r"\D", "", value)
        else:
            value = value.lower()
        yield kind, value, start, end


def components(kind: str, value: str) -> list[tuple[str, str]]:
    """Kind and value of the parts that have surrogates of their own: a name's, or the whole entity."""
    if not kind.startswith("name:"):
        return [(kind, value)]
    *first, family = value.split(" ")
    return [*((kind.replace("name:", "first:"), x) for x in first), ("family", family)]


def _luhn(digits: str) -> int:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10


def surrogate(key: bytes, kind: str, value: str, attempt: int = 0) -> str:
    """The canonical surrogate of a canonical value; another one for each attempt."""
    seed = hmac.new(key, f"{kind}\0{value}\0{attempt}".encode(), hashlib.sha512).digest()
    number = int.from_bytes(seed, "big")

    def draw(choices):
        nonlocal number
        number, place = divmod(number, len(choices))
        if not number:
            number = int.from_bytes(hashlib.sha512(seed + bytes([place % 256])).digest(), "big")
        return choices[place]

    if kind == "family" or kind.startswith("first:"):
        # Further attempts are longer, so that there are always enough names.
        script = "cyrillic" if re.search("[а-яё]", value) else "latin"
        stem = "" if kind == "family" else draw(FIRST_NAMES[kind[6:], script]).lower()
        return stem + "".join(draw(SYLLABLES[script]) for _ in range(2 * attempt if stem else 4 + attempt // 2))
    if kind == "address":
        return ".".join(str(draw(range(1, 255))) for _ in range(4))
    if kind == "email":
        user = re.sub(r"[^\W_]", lambda c: draw("0123456789" if c[0].isdigit() else "abcdefghijklmnopqrstuvwxyz"), value.partition("@")[0])
        return f"{user}@{''.join(draw('abcdefghijklmnopqrstuvwxyz') for _ in range(8))}.example.com"
    if kind == "secret":
        letters = "abcdef" if re.fullmatch("[0-9a-f]+", value) else "abcdefghijklmnopqrstuvwxyz"
        return re.sub(r"\w", lambda c: draw("0123456789" if c[0].isdigit() else letters), value)
    # A number keeps its length and, of a phone, the country code's first digit; a card stays valid or invalid.
    digits = (value[0] if kind == "phone" else draw("123456789")) + "".join(draw("0123456789") for _ in value[1:])
    if kind == "card" and not _luhn(value):
        digits = next(digits[:-1] + last for last in "0123456789" if not _luhn(digits[:-1] + last))
    return digits


def rendered(original: str, kind: str, value: str) -> str:
    """The canonical surrogate in the format of the text that it replaces."""
    if kind in ("card", "id", "phone"):
        digits = iter(value)
        return re.sub(r"\d", lambda _: next(digits), original)
    if original.isupper():
        return value.upper()
    return value.title() if kind.startswith(("name:", "first:")) else value


def _found(docs: DataFrame) -> DataFrame:
    """A row for each entity of each document."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in t.slices(batches):
            batch = batch.filter(pc.fill_null(pc.match_substring_regex(batch.column("text"), HINT), False))
            rows = [(row, kind, value) for row, text in enumerate(batch.column("text").to_pylist()) for kind, value in {part for x in entities(text) for part in components(*x[:2])}]
            owner = pa.array([row for row, _, _ in rows], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(owner), *(pa.array([row[i] for row in rows], pa.string()) for i in (1, 2))], ["doc_id", "kind", "value"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id {id_type}, kind string, value string")


def clashes(found: DataFrame, key: bytes) -> DataFrame:
    """``kind``, ``value`` and ``attempt`` of the entities whose first surrogate does not do.

    A surrogate does not do if it is an entity of the same kind itself, or if
    an entity with a smaller value has it already.
    """
    derived = F.udf(lambda kind, value, attempt: surrogate(key, kind, value, attempt), "string")
    known = found.select("kind", "value").distinct().transform(checkpointed)
    tried = known.withColumn("attempt", F.lit(0)).withColumn("surrogate", derived("kind", "value", "attempt"))
    while True:
        tried = tried.transform(checkpointed)
        owners = tried.groupBy("kind", "surrogate").agg(F.min(F.struct(-F.col("attempt"), F.col("value"))).alias("owner"), F.count("*").alias("size"))
        shared = tried.join(owners.where("size > 1"), ["kind", "surrogate"]).where(F.col("value") != F.col("owner.value")).select("kind", "value")
        real = tried.join(known.select("kind", F.col("value").alias("surrogate")), ["kind", "surrogate"], "left_semi").select("kind", "value")
        again = shared.union(real).distinct().withColumn("again", F.lit(1)).transform(checkpointed)
        if again.isEmpty():
            return tried.where("attempt > 0").select("kind", "value", "attempt")
        tried = tried.join(again, ["kind", "value"], "left").withColumn("attempt", F.col("attempt") + F.coalesce("again", F.lit(0)))
        tried = tried.withColumn("surrogate", F.when(F.col("again") == 1, derived("kind", "value", "attempt")).otherwise(F.col("surrogate"))).drop("again")


def replace_entities(docs: DataFrame, key: bytes) -> DataFrame:
    """``docs`` with surrogates in ``text``, and ``replaced``, the number of entities replaced.

    Other text is left as it is; null stays null. A column named ``replaced`` is replaced.
    """
    found = _found(docs).transform(checkpointed)
    anew = clashes(found, key)
    attempt_column = "_" * max(map(len, docs.columns)) + "_attempts"  # no column of the documents has this name
    overrides = found.join(anew, ["kind", "value"]).groupBy("doc_id").agg(F.collect_set(F.struct("kind", "value", "attempt")).alias(attempt_column)).transform(checkpointed)
    small = overrides.limit(SENT_ROWS + 1).count() <= SENT_ROWS
    columns = docs.columns
    docs = docs.join(F.broadcast(overrides) if small else overrides, "doc_id", "left")

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        texts, counts = batch.column("text").to_pylist(), [0] * batch.num_rows
        hinted = pc.fill_null(pc.match_substring_regex(batch.column("text"), HINT), False)
        for row in pc.indices_nonzero(hinted).to_pylist():
            attempts = {(x["kind"], x["value"]): x["attempt"] for x in batch.column(attempt_column)[row].as_py() or ()}
            parts, end = [], 0
            for kind, value, start, stop in entities(texts[row]):
                new = " ".join(surrogate(key, *part, attempts.get(part, 0)) for part in components(kind, value))
                parts += [texts[row][end:start], rendered(texts[row][start:stop], kind, new)]
                end, counts[row] = stop, counts[row] + 1
            texts[row] = "".join(parts) + texts[row][end:]
        return [pa.array(texts, pa.string()), pa.array(counts, pa.int32())]

    done = t.with_columns(docs, "text string, replaced int", compute)
    return done.select(*(name for name in columns if name != "replaced"), "replaced")

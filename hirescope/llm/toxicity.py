"""Toxicity from two class-conditional language models of word pairs.

One model is counted on toxic text, one on ordinary text, over all labelled
documents. Both use interpolated Kneser-Ney smoothing: one is taken off every
count, and what that frees goes to the level below. A pair backs off to its last
word, counted by the different words before it, and a word to the counts that the
classes share. A toxic text is taken for ordinary language with a few words of
toxic language, so the many rare words of a text do not drown its few insults.

Counts are kept for every word and pair, in tables that grow with the text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.llm import text as t
from hirescope.llm.training import Logistic, labelled_texts
from hirescope.session import new_run_folder

#: Share of a toxic text's words that are drawn from toxic language.
TOXIC_WORDS = 0.01
#: About so many of the most frequent expressions are sent to the executors; the others' weights are joined.
FREQUENT = 1 << 22
#: Size of the filter that keeps words without weight out of the join; its size bounds what is sent to the executors.
PLACES = 1 << 24
CALIBRATION_ROWS = 8000
CALIBRATION_FOLDS = 4  # one of which calibrates, while the others are counted

_WORDS = t.word_bytes(letters_and_digits=True)
_START = 0x1E3779B97F4A7C15  # stands before a text's first word
_TURN = 21  # bits by which the first hash of a pair is turned, so that its order counts


def word_pairs(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct pairs of a word and the one before it: the text's row, and the hashes of the pair, its last and its first word.

    A text's first word has a pair of its own.
    """
    flat, offsets = t.utf8(pc.utf8_lower(column))
    words, _, _, at = t.words(flat, offsets, _WORDS)
    before = np.zeros_like(words)
    before[1:] = words[:-1]
    before[at[:-1][at[:-1] < len(words)]] = _START
    pairs = (before << np.uint64(_TURN) | before >> np.uint64(64 - _TURN)) ^ words
    return _distinct(np.repeat(np.arange(len(column)), np.diff(at)), pairs, words, before)


def _distinct(rows: np.ndarray, hashes: np.ndarray, *others: np.ndarray) -> tuple[np.ndarray, ...]:
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    first = np.ones(len(rows), bool)
    first[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    return rows[first], hashes[first], *(other[order][first] for other in others)


def count(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """How often each ``expression``, a pair or a word, occurs in ``ordinary`` and ``toxic`` text, over all labelled documents.

    A pair counts the texts that hold it. A word, which has itself as ``word``,
    counts the different words ``before`` it, and those that follow it in
    ``ordinary_next`` and ``toxic_next``. Labels grow with the documents, so both
    sides are shuffled at every size.
    """
    texts = docs.select("doc_id", "text").join(labelled.select("doc_id", "label").dropna().hint("merge"), "doc_id")

    def tally(batches):
        for batch in t.slices(batches):
            labels = batch.column("label").to_numpy() == 1
            rows, pairs, words, before = word_pairs(batch.column("text"))
            toxic = labels[rows]
            _, first, place = np.unique(pairs, return_index=True, return_inverse=True)
            counts = [np.bincount(place[toxic == value], minlength=len(first)) for value in (False, True)]
            order = np.argsort(before[first])  # equal words side by side compress well
            first, counts = first[order], [x[order] for x in counts]
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(x[first].view(np.int64)) for x in (before, words)), *(pa.array(x, pa.int32()) for x in counts)],
                ["before", "word", "ordinary", "toxic"])

    counted = texts.select("text", "label").mapInArrow(tally, "before bigint, word bigint, ordinary int, toxic int")
    pairs = counted.groupBy("before", "word").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))
    sides = pairs.selectExpr("ordinary > 0 AS in_ordinary", "toxic > 0 AS in_toxic", "stack(2, word, true, before, false) AS (word, last)")
    words = sides.groupBy("word").agg(*(
        F.count_if(F.col(f"in_{kind}") & (F.col("last") == last)).alias(kind + name)
        for last, name in ((True, ""), (False, "_next")) for kind in ("ordinary", "toxic")))
    turned = F.shiftleft("before", _TURN).bitwiseOR(F.shiftrightunsigned("before", 64 - _TURN))
    return pairs.withColumn("expression", turned.bitwiseXOR(F.col("word"))).unionByName(
        words.withColumn("expression", F.col("word")), allowMissingColumns=True)


def kneser_ney(count: Column, total: Column, kinds: Column, below: Column) -> Column:
    """Probability of an expression found ``count`` times among ``total``, which are of so many ``kinds``.

    One is taken off each kind's count, and shared out by the probabilities of the level ``below``.
    """
    return (F.greatest(count - 1, F.lit(0)) + kinds * below) / total


def _over_unseen(count: Column, kinds: Column, below: Column) -> Column:
    """``kneser_ney`` over its value for a count of 0, in which the total cancels out."""
    return F.when(count > 1, kneser_ney(count, kinds * below, kinds, below)).otherwise(1.0)


def _evidence(ratio: Column) -> Column:
    """Log-likelihood ratio of a text with some toxic language to an ordinary one, for a word with this ratio of probabilities."""
    return F.log(1 - TOXIC_WORDS + TOXIC_WORDS * ratio)


def weigh(counted: DataFrame) -> DataFrame:
    """``expression``, its ``weight`` as evidence, whether it is a ``pair``, and how often it was ``found``.

    Probabilities are taken over those of unseen expressions, whose ratio only
    tells how much text each class has. A pair's weight comes on top of its last
    word's. Expressions without weight are left out.
    """
    words = counted.where("expression = word")
    kinds = [F.count_if(F.expr(found)) for found in ("ordinary > 0", "toxic > 0", "ordinary + toxic > 0")]
    *totals, ordinary_kinds, toxic_kinds, all_kinds = (F.lit(float(x or 0)) for x in words.agg(F.sum("ordinary"), F.sum("toxic"), *kinds).first())
    both = F.col("ordinary") + F.col("toxic")
    words = words.withColumn("shared", kneser_ney(both, totals[0] + totals[1], all_kinds, 1 / (all_kinds + 1)))
    ratio = _over_unseen(F.col("toxic"), toxic_kinds, F.col("shared")) / _over_unseen(F.col("ordinary"), ordinary_kinds, F.col("shared"))
    words = words.select(
        "word", "ordinary_next", "toxic_next", both.alias("found"), ratio.alias("ratio"),
        kneser_ney(F.col("ordinary"), totals[0], ordinary_kinds, F.col("shared")).alias("ordinary_below"),
        kneser_ney(F.col("toxic"), totals[1], toxic_kinds, F.col("shared")).alias("toxic_below"))
    pairs = counted.where("expression != word AND (ordinary > 1 OR toxic > 1)").select("expression", "before", "word", "ordinary", "toxic")
    pairs = pairs.join(words.select("word", "ratio", "ordinary_below", "toxic_below"), "word")
    pairs = pairs.join(words.select(F.col("word").alias("before"), "ordinary_next", "toxic_next"), "before")
    beyond = (_over_unseen(F.col("toxic"), F.col("toxic_next"), F.col("toxic_below"))
              / _over_unseen(F.col("ordinary"), F.col("ordinary_next"), F.col("ordinary_below")))
    weights = words.select(F.col("word").alias("expression"), _evidence(F.col("ratio")).alias("weight"), F.lit(False).alias("pair"), "found")
    weights = weights.union(pairs.select(
        "expression", _evidence(beyond * F.col("ratio")) - _evidence(F.col("ratio")), F.lit(True), both))
    return weights.where("weight != 0")


@dataclass
class ToxicityModel:
    weights: DataFrame  # of expressions that are not among the frequent ones
    frequent: np.ndarray  # sorted hashes
    frequent_weights: np.ndarray
    places: np.ndarray  # which of PLACES hold an expression of ``weights``
    calibration: Logistic | None = None

    @classmethod
    def of(cls, weights: DataFrame) -> ToxicityModel:
        """The most frequent expressions' weights in memory, the others' as a table."""
        sizes = sorted(weights.groupBy("found").count().collect(), reverse=True)
        least = [row.found for row, total in zip(sizes, np.cumsum([row["count"] for row in sizes])) if total <= FREQUENT]
        often = F.col("found") >= (least[-1] if least else 1 << 62)
        frequent = weights.where(often).select("expression", "weight").toArrow()
        hashes = frequent.column("expression").to_numpy().view(np.uint64)
        order = np.argsort(hashes)
        others = weights.where(~often)
        places = np.zeros(PLACES, bool)
        places[others.select(F.shiftrightunsigned("expression", 40).alias("place")).distinct().toArrow().column("place").to_numpy()] = True
        return cls(others, hashes[order], frequent.column("weight").to_numpy()[order].astype(np.float32), places)


def _text_key() -> Column:
    return F.unhex(F.md5("text"))


def evidence(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``key`` of each distinct text with words, the summed weights of its ``words`` and ``pairs``, and its ``length`` in distinct pairs."""
    shared = docs.sparkSession.sparkContext.broadcast((model.frequent, model.frequent_weights, model.places))

    def find(batches):
        frequent, weights, places = shared.value
        for batch in t.slices(batches):
            rows, pairs, words, _ = word_pairs(batch.column("text"))
            length = np.bincount(rows, minlength=batch.num_rows)
            texts, sums, others = np.flatnonzero(length), [], []
            for hashes in (words, pairs):
                at = np.minimum(np.searchsorted(frequent, hashes), max(len(frequent) - 1, 0))
                known = frequent[at] == hashes if len(frequent) else np.zeros(len(hashes), bool)
                sums.append(np.bincount(rows[known], weights[at[known]], batch.num_rows)[texts].astype(float))
                near = np.flatnonzero(~known & places[hashes >> np.uint64(40)])
                others.append((rows[near], hashes[near].view(np.int64)))
            keys = pc.take(batch.column("key"), pa.array(texts))
            # A text's own row has a hash for an expression, which spreads these rows over the join, copies too.
            own = t.mixed(np.frombuffer(b"".join(keys.to_pylist()), np.uint64)[::2] + texts.astype(np.uint64)).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [keys, pa.array(length[texts]), pa.array(own), pa.array(np.zeros(len(texts), np.int64)), *map(pa.array, sums)], names)
            held = pa.table({"row": np.concatenate([x for x, _ in others]), "expression": np.concatenate([x for _, x in others])})
            held = held.group_by(["row", "expression"]).aggregate([([], "count_all")]).combine_chunks()
            none = pa.array(np.zeros(held.num_rows))
            yield from pa.table(
                [pc.take(batch.column("key"), held.column("row").combine_chunks()), pa.array(np.zeros(held.num_rows, np.int64)),
                 held.column("expression"), held.column("count_all"), none, none], names).to_batches()

    fields = "key binary, length bigint, expression bigint, times bigint, words double, pairs double"
    names = [field.split()[0] for field in fields.split(", ")]
    found = docs.select("text", _text_key().alias("key")).mapInArrow(find, fields)
    weighed = found.join(model.weights, "expression", "left")
    joined = lambda pair: F.when(F.col("pair") == pair, F.col("weight") * F.col("times")).otherwise(0.0)
    copies = F.count_if(F.col("length") > 0)  # each copy of a text has a row with its length
    return weighed.groupBy("key").agg(
        (F.sum(F.col("words") + joined(False)) / copies).alias("words"), (F.sum(F.col("pairs") + joined(True)) / copies).alias("pairs"),
        F.max("length").alias("length"))


def _features() -> list[Column]:
    """The words' evidence over the text's length and over its square root, also as a logarithm, and the pairs' over its length."""
    words, pairs, length = F.coalesce("words", F.lit(0.0)), F.coalesce("pairs", F.lit(0.0)), F.coalesce("length", F.lit(1))
    return [words / length, words / F.sqrt(length), F.log1p(F.greatest(words / F.sqrt(length), F.lit(0.0))), pairs / length]


def train(docs: DataFrame, labelled: DataFrame) -> ToxicityModel:
    """Count all labelled documents (``labelled``: doc_id, label 1 for toxic) but
    one fold, from which at most CALIBRATION_ROWS calibrate the score."""
    spark = docs.sparkSession
    folder = new_run_folder(spark, "toxicity")
    fold = F.pmod(F.xxhash64(F.col("doc_id"), F.lit(1)), F.lit(CALIBRATION_FOLDS))
    counted = count(docs.where(fold != 0), labelled.where(fold != 0))
    counted.where("expression = word OR ordinary > 1 OR toxic > 1").write.parquet(f"{folder}/counts")
    weigh(spark.read.parquet(f"{folder}/counts")).write.parquet(f"{folder}/weights")
    model = ToxicityModel.of(spark.read.parquet(f"{folder}/weights"))
    texts = spark.createDataFrame(labelled_texts(docs, labelled.where(fold == 0), CALIBRATION_ROWS))
    known = texts.withColumn("key", _text_key()).join(evidence(texts, model), "key", "left")
    known = known.select(F.col("label").cast("double"), *_features()).toPandas().to_numpy(float)
    known = known[np.lexsort(known.T)]
    model.calibration = Logistic.fit(known[:, 1:], known[:, 0])
    return model


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score``, the chance from 0 to 1 that the text is toxic.

    A null text scores like an empty one. A column named ``score`` is replaced.
    """
    columns = [name for name in docs.columns if name.lower() != "score"]
    known = t.packed(docs.select(*(f"`{name}`" for name in columns))).withColumn("key", _text_key())
    scored = known.join(evidence(docs, model), "key", "left").withColumn("score", model.calibration.chance(_features()))
    return scored.select(*(F.col("text") if name == "text" else F.col("row").getField(name).alias(name) for name in columns), "score")

"""Quality rules, and the choice of documents that read like trusted text.

Words and pairs of neighbouring words are hashed into buckets. Their shares in
trusted text and in the whole corpus make two multinomial models. A document's
likeness is the mean log-likelihood ratio of its words and pairs under the two,
so its length does not matter. Every document is held against one limit: no
sampling, so a document's verdict does not change from run to run. All of it is
column expressions; weights are whole numbers, so their sums do not depend on
the order of the rows.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.operators.components import checkpointed

BUCKETS = 1 << 16
UNIT = 1 << 20  # a weight of 1, as a whole number

FOLDS = 5  # of trusted documents, one of which sets the limit

SEPARATORS = "\t\n\v\f\r "
SYMBOLS = "#*$%&|<>"


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, though ``body`` may use it for every element of an array."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """What stands between whitespace."""
    spaced = reduce(lambda text, mark: F.replace(text, F.lit(mark), F.lit(" ")), SEPARATORS.strip(" "), text)
    return F.array_remove(F.split(spaced, " "), "")


def following(words: Column, count: int = 1) -> Column:
    """Each word with the ``count`` words after it, as structs; those at the end lack some."""
    return F.arrays_zip(words, *(F.slice(words, 2 + i, F.greatest(F.size(words), F.lit(1))) for i in range(count)))


def symbols(text: Column) -> Column:
    """How many characters are SYMBOLS."""
    return reduce(Column.__add__, (F.octet_length(text) - F.octet_length(F.replace(text, F.lit(mark), F.lit(""))) for mark in SYMBOLS))


def repeated_lines(text: Column) -> Column:
    """Lines with a word that are equal to an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SEPARATORS)) != "")
    return bound(lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))


def repeated_words(words: Column) -> Column:
    """Words inside those runs of three words that occur twice or more.

    Runs are told apart by 64-bit hashes, which are sorted with their places,
    so that equal ones are neighbours.
    """
    def again(ordered: Column) -> Column:
        same = lambda x, i: F.coalesce(F.get(ordered, i)["run"] == x["run"], F.lit(False))
        return F.sort_array(F.transform(F.filter(ordered, lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["at"]))

    def covered(starts: Column) -> Column:
        # A run adds the words that the run before it does not hold.
        new = lambda at, i: F.least(F.lit(3), F.coalesce(at - F.get(starts, i - 1), F.lit(3)))
        return F.aggregate(F.transform(starts, new), F.lit(0), lambda total, x: total + x)

    runs = F.slice(following(words, 2), 1, F.greatest(F.size(words) - 2, F.lit(0)))
    ordered = F.sort_array(F.transform(runs, lambda run, i: F.struct(F.xxhash64(run).alias("run"), i.alias("at"))))
    return bound(bound(ordered, again), covered)


def _buckets(pair: Column) -> list[Column]:
    """The buckets of a word and of its pair with the next one; a last word, which has no next one, counts twice."""
    return [F.pmod(F.xxhash64(x), F.lit(BUCKETS)).cast("int") for x in (pair["words"], pair)]


def weights(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """One row with an array of BUCKETS weights: the log-likelihood ratio of trusted text to all text, in UNITs.

    ``trusted`` has the doc_id of trusted documents. Every bucket counts as
    seen once more than it was, so a bucket that neither model knows, and
    every one where no document is trusted, weighs about nothing.
    """
    def counted(docs: DataFrame, name: str) -> DataFrame:
        pairs = docs.select(words(F.col("text")).alias("words")).select(F.explode(following(F.col("words"))).alias("pair"))
        return pairs.select(F.explode(F.array(*_buckets(F.col("pair")))).alias("bucket")).groupBy("bucket").agg(F.count("*").alias(name))

    # Ids grow with the corpus, so texts and ids are shuffled at every size.
    chosen = docs.join(trusted.select("doc_id").hint("merge"), "doc_id", "left_semi")
    every = docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"))
    counts = every.join(counted(docs, "seen"), "bucket", "left").join(counted(chosen, "liked"), "bucket", "left").fillna(0)
    table = counts.agg(F.sum("liked").alias("all_liked"), F.sum("seen").alias("all_seen"), F.sort_array(F.collect_list(F.struct("bucket", "liked", "seen"))).alias("cells"))
    share = lambda count, total: (count + 1) / (total + BUCKETS)
    weight = lambda x: F.when(F.col("all_liked") > 0, F.round(UNIT * F.log(share(x["liked"], F.col("all_liked")) / share(x["seen"], F.col("all_seen"))))).otherwise(0)
    return table.select(F.transform("cells", lambda x: weight(x).cast("int")).alias("weights"))


def figures(docs: DataFrame, model: DataFrame) -> DataFrame:
    """doc_id, the rules' figures, and ``likeness`` by the weights of ``model``, in UNITs."""
    text = F.col("text")
    split = docs.select("doc_id", F.coalesce(text, F.lit("")).alias("text")).withColumn("words", words(text))
    counts = {
        "n_words": F.size("words"), "word_chars": F.length(F.array_join("words", "")), "n_symbols": symbols(text),
        "n_dup_lines": repeated_lines(text), "n_repeat_words": repeated_words(F.col("words"))}
    counted = split.select("doc_id", F.xxhash64("text").alias("digest"), "words", *(value.cast("bigint").alias(name) for name, value in counts.items()))
    word, pair = (F.get(model.scalar(), bucket) for bucket in _buckets(F.col("pair")))
    keys = ["doc_id", "digest", *counts]
    weighed = counted.select(*keys, F.explode_outer(following(F.col("words"))).alias("pair")).select(*keys, (word + pair).alias("weight"))
    # Words are added up where their text was read; only one row for each text is shuffled.
    summed = weighed.groupBy(*keys).agg(F.sum("weight").alias("weight"), F.count("*").alias("rows"))
    likeness = F.when(F.col("n_words") > 0, F.round(F.col("weight") / (2 * F.col("rows")))).otherwise(0).cast("int")
    copies = F.expr("rows div greatest(n_words, 1)").cast("int")
    return summed.select("doc_id", *counts, likeness.alias("likeness"), F.explode(F.array_repeat(F.lit(0), copies))).drop("col")


def judge(docs: DataFrame, trusted: DataFrame, trusted_kept: float = 0.999, least_words: int = 50, most_repeated_percent: int = 50) -> DataFrame:
    """The rules' figures, ``likeness`` and the verdicts ``base_failed`` and ``kept`` for every document.

    Columns: doc_id, n_words, word_chars, n_symbols, n_dup_lines and
    n_repeat_words, then likeness, base_failed and kept. A document fails the
    rules if it has fewer than ``least_words`` words, or if more than
    ``most_repeated_percent`` percent of them stand in repeated runs of three.
    It is kept if it passes them and is at least as like trusted text as
    all but 1 - ``trusted_kept`` of the trusted documents that pass; with no
    such document, likeness rejects nothing. One fold of the trusted documents
    sets this limit, and the others are the trusted text, so that both the
    limit and all other documents are judged by text that is not their own.

    A null or empty text has no words and likeness 0. Repeated rows are judged
    alike and stay repeated. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    held_out = F.pmod(F.xxhash64(F.col("doc_id"), F.lit(3)), F.lit(FOLDS)) == 0
    model = weights(docs, trusted.where(~held_out)).transform(checkpointed)
    judged = figures(docs, model).transform(checkpointed)
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated_percent * F.col("n_words"))

    liked = judged.where(~failed).join(trusted.where(held_out).select("doc_id"), "doc_id", "left_semi")
    limit = liked.agg(F.percentile("likeness", F.lit(1 - trusted_kept)).alias("limit")).scalar()
    kept = ~failed & F.coalesce(F.col("likeness") >= limit, F.lit(True))
    return judged.select("*", failed.alias("base_failed"), kept.alias("kept")).withColumn("likeness", F.col("likeness") / UNIT)

"""Scoring texts for toxicity with boosted trees over a few dense features.

A lexicon is learned first: words and word beginnings that stand in toxic texts far
more often than in others.  Word beginnings catch inflected forms in any language.
The features are how dense and how telling lexicon words are, how close they stand
to a second person, and the rates of capitals, punctuation and obfuscated words.
Spark's gradient-boosted trees combine them, and an isotonic regression, fitted on
rows that the trees have not seen, turns their output into a probability.

The lexicon and the trees are fitted on at most ``max_rows`` labelled rows.  While
they are, a row's own label is taken out of the lexicon's counts, so that a word seen
in one text only doesn't give that text away.  Null and empty texts have all features
zero and get the score that such texts deserve.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm.batches import add_columns, table
from emporia.operators.lineage import materialize

WORD = re.compile(r"[^\W_]+")
# A word in which digits or signs stand for letters, or letters are kept apart.
OBFUSCATED = re.compile(r"\b[a-z]+[0-9@$!*]+[a-z]+\b|\b(?:[a-z][.*_-]){3,}[a-z]\b", re.I)
PUNCTUATION = re.compile(r"[!?]")
# Second-person words of English, German, French and Spanish.
SECOND_PERSON = frozenset("you your yours yourself du dich dir dein deine ihr euch tu toi te ton ta tes vous votre vos tú ti tuyo usted ustedes vosotros".split())
PREFIXES = (5, 6, 7)


def terms(word: str) -> list[str]:
    """The word itself and its beginnings, marked as such."""
    return [word, *[word[:n] + "~" for n in PREFIXES if len(word) > n]]


class Lexicon:
    """Counts of labelled texts by term, and the weights that follow from them."""

    def __init__(self, counts: dict[str, tuple[int, int]], toxic: int, clean: int):
        self.counts, self.toxic, self.clean = counts, toxic, clean

    def weight(self, term: str, label: int | None) -> float:
        """Log ratio of the term's shares in toxic and clean texts, without the text's own label."""
        toxic, clean = self.counts[term]
        toxic, clean = toxic - (label == 1), clean - (label == 0)
        return math.log((toxic + 0.5) / (self.toxic + 1)) - math.log((clean + 0.5) / (self.clean + 1))

    def features(self, text: str, label: int | None = None) -> list[float]:
        words = WORD.findall(text.lower())
        if not words:
            return [0.0] * 10
        weights = {}
        for word in set(words):
            known = [self.weight(t, label) for t in terms(word) if t in self.counts]
            if known and max(known) > 0:
                weights[word] = max(known)
        hits = [i for i, w in enumerate(words) if w in weights]
        strong = [i for i in hits if weights[words[i]] > 2]
        you = [i for i, w in enumerate(words) if w in SECOND_PERSON] if strong else []
        near = sum(bisect_left(you, i - 5) < bisect_right(you, i + 5) for i in strong)
        letters = sum(map(len, words))
        return [
            max(weights.values(), default=0.0),
            sum(sorted(weights.values())[-3:]),
            sum(weights[words[i]] for i in hits) / len(words),
            float(len(strong)),
            len(strong) / len(words),
            near / len(words),
            sum(map(str.isupper, text)) / letters,
            len(PUNCTUATION.findall(text)) / len(words),
            len(OBFUSCATED.findall(text)) / len(words),
            math.log1p(len(words)),
        ]


def learn_lexicon(rows: DataFrame, min_toxic: int, size: int) -> Lexicon:
    """The ``size`` most telling terms among those in at least ``min_toxic`` toxic texts (text, label)."""

    def run(batches):
        for batch in batches:
            toxic, clean = Counter(), Counter()
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
                (toxic if label else clean).update({t for w in set(WORD.findall((text or "").lower())) for t in terms(w)})
            names = list(toxic.keys() | clean.keys())
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array([toxic[n] for n in names], pa.int64()), pa.array([clean[n] for n in names], pa.int64())], names=["term", "toxic", "clean"])

    totals = rows.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count(F.lit(1))).first()
    toxic, clean = int(totals[0]), int(totals[1] - totals[0])
    counted = rows.mapInArrow(run, "term string, toxic long, clean long").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    ratio = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    telling = counted.where(F.col("toxic") >= min_toxic).withColumn("ratio", ratio).where("ratio > 1.5").orderBy(F.desc(F.col("ratio") * F.sqrt("toxic")), "term").limit(size)
    return Lexicon({r["term"]: (r["toxic"], r["clean"]) for r in telling.collect()}, toxic, clean)


def with_features(rows: DataFrame, lexicon: Lexicon, labelled: bool = False) -> DataFrame:
    """``rows`` without their text, with ``features``."""
    shared = rows.sparkSession.sparkContext.broadcast(lexicon)

    def make():
        lexicon = shared.value
        return lambda rows: [[lexicon.features(r["text"] or "", r["label"]) for r in rows]]

    label = F.col("label") if labelled else F.lit(None).cast("int")
    packed = rows.withColumn("__in", F.struct("text", label.alias("label"))).drop("text")
    return add_columns(packed, "features array<double>", make, text="__in", drop=("__in",)).withColumn("features", array_to_vector("features"))


def score_toxicity(docs: DataFrame, labels: DataFrame, training: Column, max_rows: int = 30_000, min_toxic: int = 4, lexicon_size: int = 2000) -> DataFrame:
    """doc_id and ``score`` (0 to 1) for every row of ``docs``, learned from ``labels`` (doc_id, toxic) where ``training`` holds.

    A quarter of the labelled rows calibrates the trees, which learn from the others; a part that
    lacks toxic or clean texts is replaced by all rows.  Of several texts of a doc_id the
    first in order is learned from, and each gets its score.
    """
    usable = labels.where(training & F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("label"))
    chosen = materialize(usable.orderBy(F.xxhash64("doc_id")).limit(max_rows))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = materialize(texts.groupBy("doc_id").agg(F.min("text").alias("text"), F.max("label").alias("label")))
    lexicon = learn_lexicon(rows.select("text", "label"), min_toxic, lexicon_size)
    fitted = materialize(with_features(rows, lexicon, labelled=True).withColumn("features", vector_to_array("features")))
    fitted = fitted.withColumn("features", array_to_vector("features")).withColumn("label", F.col("label").cast("double"))
    part = F.pmod(F.xxhash64(F.col("doc_id"), F.lit("fold")), F.lit(4))
    plain = docs.select("doc_id", "text")
    if fitted.select("label").distinct().count() < 2:  # nothing to tell apart: every text has the labels' mean
        mean = fitted.agg(F.coalesce(F.avg("label"), F.lit(0.0))).first()[0]
        return plain.select("doc_id", F.lit(mean).alias("score"))

    def usable_part(condition):
        rows = fitted.where(condition)
        return rows if rows.select("label").distinct().count() > 1 else fitted

    trees = GBTClassifier(maxIter=20, maxDepth=4, stepSize=0.2, minInstancesPerNode=5, subsamplingRate=0.8, seed=1).fit(usable_part(part > 0))
    margin = lambda df: trees.transform(df).withColumn("margin", vector_to_array("rawPrediction")[1])
    isotonic = IsotonicRegression(featuresCol="margin", labelCol="label", predictionCol="calibrated").fit(margin(usable_part(part == 0)))
    scored = isotonic.transform(margin(with_features(plain, lexicon)).select("doc_id", "margin"))
    return scored.select("doc_id", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "calibrated")).alias("score"))


def toxicity_report(spark: SparkSession, source: str) -> DataFrame:
    """Per document: its score, the prediction at 0.7, and whether its label was held out (a third are)."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    scored = score_toxicity(table(spark, source, "documents"), table(spark, source, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))

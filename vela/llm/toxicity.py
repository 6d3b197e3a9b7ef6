"""Toxicity by two Kneser-Ney language models: one of toxic and one of ordinary texts.

The models spell words: they give the next character from the word so far. A class takes a
discount from what it has counted after a beginning, and what the discount frees goes to
backoff probabilities that both classes share. Those are Kneser-Ney's: a character counts
after the last few as often as there are different beginnings in which it follows them, not
as often as it occurs. So an expression that only toxic texts have is unlikely in ordinary
ones, forms of it are recognised by their stem, and what neither class knows says nothing.
A text's evidence is the difference of its two log-likelihoods, normalised by its length.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vela.session import fresh_dir

LONGEST = 40  # characters; what is longer counts as several words
WORDS = re.compile(rf"[^\W_]{{1,{LONGEST}}}")
END, START = "\n", "\t"  # no word holds them
CONTEXT = 3  # characters that shared probabilities look back
SHORT = 50  # words without evidence that every text has besides its own, so that short ones need more
HELD = 10  # one text in so many is held back to fit the curve
CACHED_WORDS = 300_000


def words_of(text: str | None) -> list[str]:
    return WORDS.findall((text or "").lower())


@dataclass
class Toxicity:
    """Evidence by beginning of a word, and the curve from a text's evidence to its score."""

    evidence: dict[str, float]
    slope: float = 0.0
    base: float = 0.0

    def __post_init__(self):
        self.known: dict[str, float] = {}

    def word(self, word: str) -> float:
        if (found := self.known.get(word)) is None:
            start = word + END
            while start and start not in self.evidence:
                start = start[:-1]
            found = self.evidence.get(start, 0.0)
            if len(self.known) >= CACHED_WORDS:
                self.known.clear()
            self.known[word] = found
        return found

    def text(self, text: str | None) -> float:
        """Difference of the log-likelihoods by length; 0 without words."""
        words = words_of(text)
        return math.fsum(map(self.word, words)) / (len(words) + SHORT)

    def score(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, self.base + self.slope * evidence))))


class Backoff:
    """Kneser-Ney probabilities of a character after the last few, from numbers of different beginnings."""

    def __init__(self, beginnings: dict[str, int], discount: float):
        """``beginnings``: in how many a string's last character follows the others, for the longest strings."""
        self.discount, self.known = discount, {}
        self.counts = [Counter() for _ in range(CONTEXT + 1)]
        for string, n in beginnings.items():
            self.counts[len(string) - 1][string] += n
        for k in range(CONTEXT, 0, -1):  # a shorter string counts by the different longer ones that end in it
            for string in list(self.counts[k]):
                self.counts[k - 1][string[1:]] += 1
        self.totals, self.kinds = [Counter() for _ in self.counts], [Counter() for _ in self.counts]
        for counts, totals, kinds in zip(self.counts, self.totals, self.kinds):
            for string, n in counts.items():
                totals[string[:-1]] += n
                kinds[string[:-1]] += 1

    def __call__(self, before: str, character: str) -> float:
        """``before`` is the word so far, with its start."""
        before = before[-CONTEXT:]
        if (p := self.known.get(before + character)) is None:
            p = 1 / (len(self.counts[0]) + 1)
            for k in range(len(before) + 1):
                context = before[len(before) - k :]
                if total := self.totals[k][context]:
                    p = (max(self.counts[k][context + character] - self.discount, 0) + self.discount * self.kinds[k][context] * p) / total
            self.known[before + character] = p
        return p


def evidence_of(rows: pa.Table, backoff: Backoff, discount: float) -> dict[str, float]:
    """Log-likelihood differences of beginnings.

    ``rows``, shorter beginnings first: start, its uses in toxic and in ordinary texts, and in
    how many ways it goes on there.
    """
    place: dict[str, int] = {}
    total: dict[str, float] = {}
    (toxic, ordinary), kinds = ([rows.column(c).to_numpy() for c in some] for some in (("toxic", "ordinary"), ("kt", "ko")))
    for i, start in enumerate(rows.column("start")):
        start = start.as_py()
        if not start:
            place[start], total[start] = i, 0.0
        elif (before := place.get(start[:-1])) is not None:
            shared = backoff(START + start[:-1], start[-1])
            p, q = (
                (max(n[i] - discount, 0) + discount * k[before] * shared) / n[before] if n[before] else shared for n, k in zip((toxic, ordinary), kinds)
            )
            place[start], total[start] = i, total[start[:-1]] + math.log(p / q)
    return total


def count_beginnings(docs: DataFrame) -> DataFrame:
    """How often words begin with each string, in toxic and ordinary texts: of all, and of those held back.

    ``docs``: text, label, held. Columns: start, toxic, ordinary, held_toxic, held_ordinary.
    """
    names = ["toxic", "ordinary", "held_toxic", "held_ordinary"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = defaultdict(Counter)
            for text, label, held in zip(*(c.to_pylist() for c in batch.columns)):
                counts[label, held].update(words_of(text))
            words = list(set().union(*counts.values()))
            held = [[counts[label, True][w] for w in words] for label in (1, 0)]
            rest = [[counts[label, False][w] + h for w, h in zip(words, some)] for label, some in zip((1, 0), held)]
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), *(pa.array(c, pa.int64()) for c in (*rest, *held))], ["word", *names])

    sums = [F.sum(n).alias(n) for n in names]
    words = docs.select("text", "label", "held").mapInArrow(run, "word string, " + ", ".join(f"{n} long" for n in names)).groupBy("word").agg(*sums)
    spelt = F.concat("word", F.lit(END))
    starts = F.transform(F.sequence(F.lit(0), F.char_length(spelt)), lambda n: F.substring(spelt, F.lit(1), n))
    return words.select(F.explode(starts).alias("start"), *names).groupBy("start").agg(*sums)


def learn(starts: DataFrame, least: float, discount: float) -> Toxicity:
    """The two models' difference, from ``start, toxic, ordinary``; rarer beginnings than ``least`` back off to shorter ones."""
    starts = starts.where("toxic + ordinary > 0")
    longer = starts.where("start != ''")
    before = F.expr("left(start, char_length(start) - 1)")
    kinds = longer.groupBy(before.alias("start")).agg(F.count_if(F.col("toxic") > 0).alias("kt"), F.count_if(F.col("ordinary") > 0).alias("ko"))
    last = F.concat(F.right(F.concat(F.lit(START), before), F.lit(CONTEXT)), F.right("start", F.lit(1)))
    strings = longer.groupBy(last.alias("last")).count().toArrow()
    backoff = Backoff(dict(zip(*(strings.column(c).to_pylist() for c in ("last", "count")))), discount)
    rows = starts.where(F.col("toxic") + F.col("ordinary") >= least).join(kinds, "start", "left").na.fill(0, ["kt", "ko"])
    rows = rows.select("start", "toxic", "ordinary", "kt", "ko").toArrow()
    order = pc.sort_indices(pc.utf8_length(rows.column("start")))
    return Toxicity(evidence_of(rows.take(order), backoff, discount))


def fit_curve(evidence: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and base of a logistic curve, by Newton's method with a light pull to zero."""
    scale = float(np.std(evidence)) or 1.0
    x, w = np.stack([evidence / scale, np.ones(len(evidence))], axis=1), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -50, 50)))
        pull = np.array([0.01, 1e-6])
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(pull + 1e-9), x.T @ (p - label) + pull * w)
    return float(w[0] / scale), float(w[1])


def fit(docs: DataFrame, text: str = "text", label: str = "toxic", least: int = 50, discount: float = 0.75, curve_rows: int = 20_000) -> Toxicity:
    """Learn from texts labelled 1 (toxic) or 0; rows with other labels are left out.

    Every word of every labelled text is counted. A beginning needs ``least`` uses, whatever
    the number of texts, to have a probability of its own, so the model grows with the
    vocabulary; it is held by the driver and by every worker. The curve is fitted on about
    ``curve_rows`` rows of a tenth of the texts, with a model of the others: texts that a
    model has counted look clearer to it than new ones. That model needs a tenth fewer uses,
    so that it knows about as much. With only one label, or no rows, every text gets
    that label's share as its score.
    """
    spark = docs.sparkSession
    path = fresh_dir(spark, "labelled-texts")
    docs = docs.select(F.col(text).alias("text"), F.col(label).cast("int").alias("label")).where("label in (0, 1)")
    docs.withColumn("held", F.pmod(F.xxhash64(F.coalesce("text", F.lit(""))), F.lit(HELD)) == 0).write.parquet(path)
    docs = spark.read.parquet(path)  # read for the counts and for the curve, but joined and shuffled once

    starts = count_beginnings(docs).checkpoint()
    others = learn(starts.select("start", (F.col("toxic") - F.col("held_toxic")).alias("toxic"), (F.col("ordinary") - F.col("held_ordinary")).alias("ordinary")), least * (1 - 1 / HELD), discount)
    held = docs.where("held")
    share = curve_rows / max(held.count(), 1)
    chosen = held.where(F.pmod(F.xxhash64("text", F.lit(1)), F.lit(1_000_000)) < share * 1_000_000)
    points = chosen.select(evidence(F.col("text"), others).alias("x"), "label").toPandas()
    del others  # before the driver holds the next one
    model = learn(starts, least, discount)
    if len(points):
        model.slope, model.base = fit_curve(points.x.to_numpy(), points.label.to_numpy())
    return model


def evidence(text: Column, model: Toxicity) -> Column:
    """Each text's difference of log-likelihoods by length; 0 for null and word-less texts."""

    @F.arrow_udf("double")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([model.text(t.as_py()) for t in texts], type=pa.float64())

    return run(text)


def score(text: Column, model: Toxicity) -> Column:
    """How likely each text is toxic, from 0 to 1. Texts are read whole; null counts as empty."""

    @F.arrow_udf("double")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(model.text(t.as_py())) for t in texts], type=pa.float64())

    return run(text)

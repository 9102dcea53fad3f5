"""Toxic passages: a scan for maximum-scoring segments of token log-odds.

A token's weight is the log-odds of a toxic rather than a clean text holding it.
Its counts are smoothed by a Dirichlet prior centred on the token's beginning
(its first six, five, then four bytes), so an unseen inflection of a known word
inherits that word's weight.  A linear scan finds every maximal segment of a
document, and the theory of extreme values says how strong the best segment of
a clean document of that length gets by chance; what exceeds it is significant.

Tokens are words, and pairs of neighbouring characters in scripts that are written
without spaces.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.llm.corpus import id_remainder, labelled_sample, read, saved, set_aside, small_batches, values

# Labelled documents of each class that the model learns from at most.
LEARN_PER_CLASS = 20_000
PREFIXES = (4, 5, 6)
# Weight of the prior in documents: a token must be in several toxic texts to count by itself.
PRIOR = 10.0
# Taken off every token's weight, so that ordinary text scores below 0 and segments end.
DRIFT = 1.0
# A segment is significant when chance gives a clean text fewer than 0.01 as strong.
LEAST_SURPRISE = -math.log(0.01)
REMEMBERED_TOKENS = 150_000
FLUSH_UNITS = 100_000

# Lower-cases A-Z and turns ASCII signs other than letters and digits into spaces.
PLAIN = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()

SCORED = "strength double, n_tokens int, passages array<struct<start:int,end:int,score:double>>"

# UTF-8 characters of Thai, Lao, Burmese, Khmer, Japanese and Chinese, and their punctuation.
SPACELESS = rb"(?:\xe0[\xb8-\xbb][\x80-\xbf]|\xe1[\x80-\x82\x9e\x9f][\x80-\xbf]|[\xe3-\xe9][\x80-\xbf]{2}|\xf0[\xa0-\xb3][\x80-\xbf]{2})"
SPACELESS_CHARACTER, SPACELESS_RUN = re.compile(SPACELESS), re.compile(SPACELESS + rb"+")
SPACELESS_PUNCTUATION = re.compile(rb"\xe3\x80[\x80-\xbf]|\xef\xbc[\x81-\x8f\x9a-\xa0]|\xef\xbd[\x9b-\xa5]")


def _pairs(run: re.Match) -> bytes:
    """The run's characters in overlapping pairs; a single one stays alone."""
    found = SPACELESS_CHARACTER.findall(run[0])
    return b" %b " % (b" ".join(map(bytes.__add__, found, found[1:])) or run[0])


def tokens(text: bytes) -> list[bytes]:
    plain = text.translate(PLAIN)
    if not plain.isascii() and SPACELESS_CHARACTER.search(plain):
        plain = SPACELESS_RUN.sub(_pairs, SPACELESS_PUNCTUATION.sub(b" ", plain))
    return plain.split()


def units(token: bytes) -> list[bytes]:
    """The token's beginnings, shortest first, then the token itself (marked by a leading space)."""
    return [token[:k] for k in PREFIXES if len(token) >= k] + [b" " + token]


def unit_hash(unit: bytes) -> int:
    return xxhash.xxh3_64_intdigest(unit) >> 1


@dataclass(frozen=True)
class Weights:
    """Learned log-odds: the smoothed toxic share of every unit's mass, by the unit's hash in ascending order.

    Two arrays of numbers hold every unit of the sample in 12 bytes.
    """

    hashes: np.ndarray
    shares: np.ndarray

    def weight(self, token: bytes) -> float:
        share = 0.5
        for unit in reversed(units(token)):
            wanted = unit_hash(unit)
            at = int(np.searchsorted(self.hashes, wanted))
            if at < len(self.hashes) and self.hashes[at] == wanted:
                share = float(self.shares[at])
                break
        return math.log(share / (1 - share)) - DRIFT


class TokenWeights(dict):
    """Weight of each token, worked out once per worker."""

    def __init__(self, weights: Weights):
        super().__init__()
        self.weights = weights

    def __missing__(self, token: bytes) -> float:
        if len(self) >= REMEMBERED_TOKENS:
            self.clear()
        self[token] = value = self.weights.weight(token)
        return value


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Every maximal-scoring segment ``(start, end, score)``, in linear time.

    A segment is maximal when no part of it scores more and no longer segment
    that contains it has this property.  ``end`` is exclusive.
    """
    sums = np.concatenate(([0.0], np.cumsum(scores)))
    found: list[tuple[int, int, float, float, int]] = []  # start, end, sum before, sum after, link
    for at in np.flatnonzero(scores > 0):
        start, end, low, high = int(at), int(at) + 1, float(sums[at]), float(sums[at + 1])
        while True:
            link = len(found) - 1
            while link >= 0 and found[link][2] >= low:
                link = found[link][4]
            if link < 0 or found[link][3] >= high:
                found.append((start, end, low, high, link))
                break
            start, low = found[link][0], found[link][2]
            del found[link:]
    return [(start, end, high - low) for start, end, low, high, _ in found]


def _count_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and clean texts hold each unit, summed within a partition."""
    held = (Counter(), Counter())

    def flush() -> pa.RecordBatch:
        names = list(held[0].keys() | held[1].keys())
        above = [unit[:-1] if unit[:1] != b" " else unit[1:1 + PREFIXES[-1]] for unit in names]
        rows = pa.record_batch({"unit": pa.array(map(unit_hash, names), pa.int64()),
                                # The beginning that a unit takes its prior from; a token's is as long as itself or the longest.
                                "above": pa.array(map(unit_hash, above), pa.int64()),
                                "depth": pa.array([PREFIXES[-1] + 1 if unit[:1] == b" " else len(unit) for unit in names], pa.int32()),
                                "clean": pa.array([held[0][u] for u in names], pa.int64()),
                                "toxic": pa.array([held[1][u] for u in names], pa.int64())})
        held[0].clear()
        held[1].clear()
        return rows

    for batch in batches:
        for text, label in zip(values(batch["text"].cast(pa.binary())), values(batch["label"])):
            held[label][b""] += 1
            held[label].update({unit for token in set(tokens(text)) for unit in units(token)})
            if len(held[0]) + len(held[1]) > FLUSH_UNITS:
                yield flush()
    yield flush()


def learn_weights(sample: DataFrame) -> Weights:
    """Learn token weights from ``text, label`` rows, whose number bounds the units that reach the driver."""
    counts = (sample.select("text", "label").mapInArrow(_count_units, "unit long, above long, depth int, clean long, toxic long")
              .groupBy("unit", "above", "depth").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toArrow())
    unit, above, depth, clean, toxic = (counts[c].to_numpy() for c in ("unit", "above", "depth", "clean", "toxic"))
    texts = depth == 0
    scale = max(toxic[texts].sum(), 1) / max(clean[texts].sum(), 1)
    order = np.argsort(unit[~texts])
    unit, above, depth, clean, toxic = (x[~texts][order] for x in (unit, above, depth, clean * scale, toxic))
    shares = np.full(len(unit), 0.5)
    for length in (*PREFIXES, PREFIXES[-1] + 1):
        rows = np.flatnonzero(depth == length)
        at = np.minimum(np.searchsorted(unit, above[rows]), max(len(unit) - 1, 0))
        prior = np.where(unit[at] == above[rows], shares[at], 0.5)
        shares[rows] = (toxic[rows] + PRIOR * prior) / (toxic[rows] + clean[rows] + PRIOR)
    return Weights(unit, np.clip(shares, 1e-4, 1 - 1e-4).astype(np.float32))


@dataclass(frozen=True)
class Chance:
    """Extreme-value law of clean text: K n exp(-decay x) segments of score x or more in n tokens."""

    decay: float
    log_k: float

    def surprise(self, score: float, n_tokens: int) -> float:
        """Minus the log of how many segments as strong a clean text of that length has by chance."""
        return self.decay * score - self.log_k - math.log(max(n_tokens, 1))


def _segments(model, chance: Chance | None):
    @F.arrow_udf(SCORED)
    def segments(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights = TokenWeights(model.value)
        for texts in batches:
            out = []
            for text in values(texts.cast(pa.binary())):
                found = tokens(text or b"")
                scores = np.fromiter(map(weights.__getitem__, found), np.float64, len(found))
                passages = maximal_segments(scores)
                if chance is None:
                    strength = max((score for _, _, score in passages), default=0.0)
                else:
                    passages = [p for p in passages if chance.surprise(p[2], len(found)) > LEAST_SURPRISE]
                    strength = sum(chance.surprise(p[2], len(found)) for p in passages)
                out.append({"strength": strength, "n_tokens": len(found),
                            "passages": [{"start": a, "end": b, "score": s} for a, b, s in passages]
                            if chance else []})
            yield pa.array(out, pa.struct([
                ("strength", pa.float64()), ("n_tokens", pa.int32()),
                ("passages", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])))]))
    return segments


def fit_chance(best: DataFrame) -> Chance:
    """Fit the law to the best segment scores of clean texts (``strength, n_tokens``) by their moments.

    The best score of n tokens then follows a Gumbel law whose location grows
    with log n.  Its variance and that of log n, both divided by the squared decay,
    make up the spread of the scores, which gives the decay; their mean gives K.
    """
    found = best.where("n_tokens > 0").agg(F.stddev("strength"), F.avg("strength"), F.avg(F.log("n_tokens")), F.variance(F.log("n_tokens"))).first()
    decay = math.sqrt(math.pi ** 2 / 6 + (found[3] or 0.0)) / max(found[0] or 1.0, 0.3)
    return Chance(decay, decay * (found[1] or 0.0) - 0.5772 - (found[2] or 0.0))


def fit_logistic(binned: list[tuple[float, int, int]], steps: int = 50) -> tuple[float, float]:
    """Intercept and slope of P(label 1) from ``(x, ones, zeros)`` bins, by damped Newton steps."""
    x, ones, zeros = (np.array(column, float) for column in zip(*binned)) if binned else (np.zeros(0),) * 3
    a, b = 0.0, 0.0
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(a + b * x, -30, 30)))
        n = ones + zeros
        slope = np.array([(ones - n * p).sum() - 0.01 * a, ((ones - n * p) * x).sum() - 0.01 * b])
        w = n * p * (1 - p)
        bend = np.array([[w.sum() + 0.01, (w * x).sum()], [(w * x).sum(), (w * x * x).sum() + 0.01]])
        step = np.linalg.solve(bend, slope)
        step /= max(1.0, np.abs(step).max())
        a, b = a + step[0], b + step[1]
    return float(a), float(b)


def score_toxicity(documents: DataFrame, labelled: DataFrame) -> DataFrame:
    """Add ``toxicity``, ``toxic_passages`` and ``n_toxic_passages`` to ``documents``.

    ``labelled`` has rows ``doc_id, text, label`` (1: toxic) to learn from.  A
    hash of the id sets a quarter of them aside: the law of chance and the
    calibration from summed evidence to a probability are fitted on texts that
    the token weights have not seen.  ``toxic_passages`` lists the significant
    segments as ``start, end`` (token positions, end exclusive) and ``score``.
    Null and empty texts have no passage and the score of a clean text.
    Columns of those names are replaced; all others are kept as they are.
    """
    aside = F.pmod(F.xxhash64("doc_id", F.lit("calibrate")), F.lit(4)) == 0
    spark = documents.sparkSession
    small_batches(spark)
    model = spark.sparkContext.broadcast(learn_weights(labelled.where(~aside)))
    unseen = saved(labelled.where(aside).select("text", "label"), "calibration")
    chance = fit_chance(unseen.where("label = 0").select(_segments(model, None)("text").alias("s")).select("s.*"))
    find = _segments(model, chance)
    bins = (unseen.select("label", find("text").alias("s"))
            .groupBy(F.round(F.least(F.col("s.strength"), F.lit(50.0)), 0).alias("x"))
            .agg(F.sum("label"), F.sum(1 - F.col("label"))).collect())
    intercept, slope = fit_logistic([tuple(row) for row in bins])
    strength = F.least(F.col("found.strength"), F.lit(50.0))
    aside, restored = set_aside(documents, (), ("toxicity", "toxic_passages", "n_toxic_passages"))
    return aside.withColumn("found", find(restored["text"])).select(
        *restored.values(), (1 / (1 + F.exp(-(F.lit(intercept) + F.lit(slope) * strength)))).alias("toxicity"),
        F.col("found.passages").alias("toxic_passages"), F.size("found.passages").alias("n_toxic_passages"))


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document belongs to the quarter whose labels are never learned from."""
    return id_remainder(doc_id, 4) == 2


def labelled_texts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The labelled texts to learn from, without held-out documents."""
    return labelled_sample(documents.where(~is_held_out()), labels.where(~is_held_out()), "toxic", LEARN_PER_CLASS)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity and toxic passages of every document, learned from the labels that aren't held out."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    return score_toxicity(documents, labelled_texts(documents, read(spark, data_dir, "labels"))).select(
        "doc_id", is_held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.3).cast("int").alias("predicted"), "n_toxic_passages", "toxic_passages")

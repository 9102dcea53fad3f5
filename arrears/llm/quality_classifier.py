"""Text quality by compression: does a text pack smaller with a dictionary of good or of bad texts?"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arrears.llm.corpus import id_remainder, labelled_sample, read, saved, set_aside

# Labelled documents of each class that are learned from at most.
LEARN_PER_CLASS = 20_000
# Bytes of a class's dictionary, which is filled with whole texts; the last one may go beyond.
DICTIONARY_BYTES = 4_000_000
# High enough for the packer to look through a whole dictionary.
LEVEL = 9

SIZES = "good int, bad int, plain int, bytes int"


def dictionary_texts(labelled: DataFrame, label: int, order: Column) -> list[bytes]:
    """Whole texts of a class in the given order until ``DICTIONARY_BYTES`` are full; the sample bounds their number."""
    before = F.sum(F.octet_length("text")).over(Window.orderBy(order, "doc_id").rowsBetween(Window.unboundedPreceding, -1))
    sizes = labelled.where(F.col("label") == label).select("doc_id", "text", before.alias("before"))
    return [row.text.encode() for row in sizes.where(F.coalesce("before", F.lit(0)) < DICTIONARY_BYTES).select("text").collect()]


def _packer(dictionary: bytes | None) -> zstandard.ZstdCompressor:
    options = {"level": LEVEL, "write_content_size": False, "write_checksum": False, "write_dict_id": False}
    if not dictionary or len(dictionary) < 8:
        return zstandard.ZstdCompressor(**options)
    held = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    held.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=held, **options)


def _packed_sizes(dictionaries):
    @F.arrow_udf(SIZES)
    def packed_sizes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        good, bad = dictionaries.value
        packers = [_packer(good), _packer(bad), _packer(None)]
        for batch in batches:
            texts = [text or b"" for text in batch.cast(pa.binary()).to_pylist()]
            sizes = [pa.array([len(packer.compress(text)) for text in texts], pa.int32()) for packer in packers]
            yield pa.StructArray.from_arrays([*sizes, pa.array(list(map(len, texts)), pa.int32())],
                                             names=["good", "bad", "plain", "bytes"])
    return packed_sizes


def _features(sizes: str) -> list:
    """Inputs of the calibration: the normalised size difference, and how well the text packs at all.

    The difference of the two packed sizes is divided by their sum.  Text that
    repeats itself packs well with any dictionary and leaves no difference to
    see, so the packed share of the bytes and the text's length stand beside it.
    """
    good, bad, plain, size = (F.col(f"{sizes}.{name}").cast("double") for name in ("good", "bad", "plain", "bytes"))
    share = F.log((plain + 1) / (size + 1))
    difference = (bad - good) / (good + bad)
    length = F.log(size + 1) / 10
    return [F.lit(1.0), difference * 10, share, share * share, length, length * length, length * share,
            difference * 10 * length]


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.01, steps: int = 60) -> list[float]:
    """Weights of a logistic regression, by damped Newton steps."""
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - ridge * weights
        bend = (x * (p * (1 - p))[:, None]).T @ x + (ridge + 1e-6) * np.eye(x.shape[1])
        step = np.linalg.solve(bend, slope)
        weights += step / max(1.0, np.abs(step).max() / 5)
    return weights.tolist()


def score_quality(documents: DataFrame, labelled: DataFrame) -> DataFrame:
    """Add ``quality``, the probability that a text is good, to ``documents``.

    ``labelled`` has rows ``doc_id, text, label`` (1: good).  Texts of each class
    make its dictionary; the others calibrate the score, so that a text is never
    judged by a dictionary that holds it.  Both are bounded by the sample's size.
    Null and empty texts get a score like any other text of no length.  An
    existing column ``quality`` is replaced; all others are kept as they are.
    """
    spark = documents.sparkSession
    order = F.xxhash64("doc_id", F.lit("dictionary"))
    builds = F.pmod(order, F.lit(3)) == 0
    # Raw content serves as a dictionary for any number of texts; an empty one changes nothing.
    dictionaries = spark.sparkContext.broadcast(
        tuple(b"\n".join(dictionary_texts(labelled.where(builds), value, order)) for value in (1, 0)))
    sizes = _packed_sizes(dictionaries)
    seen = (labelled.where(~builds).select("label", sizes("text").alias("_sizes"))
            .select("label", F.array(*_features("_sizes")).alias("x")).collect())
    x = np.array([row.x for row in seen]).reshape(len(seen), len(_features("_sizes")))
    weights = fit_logistic(x, np.array([row.label for row in seen], float))
    total = sum((F.lit(w) * f for w, f in zip(weights, _features("_sizes"))), F.lit(0.0))
    aside, restored = set_aside(documents, (), ("quality",))
    return aside.withColumn("_sizes", sizes(restored["text"])).select(*restored.values(), (1 / (1 + F.exp(-total))).alias("quality"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labelled ids.

    ``held_out`` marks the fifth whose labels are never learned from.
    """
    documents = read(spark, data_dir, "documents")
    held_out = id_remainder("doc_id", 5) == 0
    labelled = saved(labelled_sample(documents.where(~held_out), read(spark, data_dir, "labels").where(~held_out),
                                     "quality", LEARN_PER_CLASS), "labelled")
    return score_quality(documents.select("doc_id", "text"), labelled).select(
        "doc_id", held_out.alias("held_out"), F.col("quality").alias("score"),
        (F.col("quality") >= 0.3).cast("int").alias("predicted"))

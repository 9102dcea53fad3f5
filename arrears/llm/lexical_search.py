"""Ranked lexical search, reversed: the items are indexed, and the documents stream through the index.

Searching for a set of items over all documents needs no index of the documents:

1. Count the items' terms in every document; their frequencies and the lengths of
   the documents give each term its weight.
2. Send an inverted index of the items' terms to all tasks.  Each document's
   counts go through it once and add to the scores of the items that they meet.
3. Every task keeps a heap of the best documents for each item; the heaps are merged.

Items are taken in blocks of ``BLOCK_TERMS`` terms, so that the index stays small
however many there are.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arrears.llm.corpus import read, saved, small_batches, values
from arrears.llm.decontamination import lowered, words

TOP = 10
# Terms of the items that are searched for at once, each counted once for every item that has it.
BLOCK_TERMS = 200_000
# Scores that a task holds at once.
CELLS = 2_000_000
# A-Z in lower case; all other ASCII but digits and letters becomes a space.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))

COUNTS = "doc_id long, n_terms long, terms array<int>, times array<int>"


def _item_terms(items: DataFrame) -> DataFrame:
    """``item_id, terms``: the different terms of each item, over all of its rows."""
    terms = F.explode(F.split(lowered(words("text")), " ")).alias("term")
    return (items.select("item_id", terms).where("term <> ''").groupBy("item_id")
            .agg(F.array_sort(F.collect_set("term")).alias("terms")))


def _count_terms(vocabulary: dict[bytes, int]):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A document's length, and how often it has each term of the vocabulary."""
        for batch in batches:
            lengths, found = [], []
            for text in values(batch["text"]):
                spoken = (text or "").encode().translate(TERM_BYTES).split()
                lengths.append(len(spoken))
                times = Counter(map(vocabulary.get, spoken))
                times.pop(None, None)
                found.append(times)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), pa.array(lengths, pa.int64()), pa.array([list(t) for t in found], pa.list_(pa.int32())),
                 pa.array([list(t.values()) for t in found], pa.list_(pa.int32()))], ["doc_id", "n_terms", "terms", "times"])
    return count


def term_weight(n_documents: int, n_holding: int) -> int:
    return math.floor(1000 * math.log((2 * n_documents + 2) / (2 * n_holding + 1)))


def best_rows(scores: np.ndarray, top: int) -> np.ndarray:
    """Rows of the ``top`` highest scores above 0, of equal ones the first."""
    if len(scores) > top:
        least = max(1, np.partition(scores, -top)[-top])
        above = np.flatnonzero(scores > least)
        return np.concatenate((above, np.flatnonzero(scores == least)[:top - len(above)]))
    return np.flatnonzero(scores > 0)


def _search(item_ids: pa.Array, holders: list[np.ndarray], weights: np.ndarray, n_documents: int, n_terms: int, top: int):
    """Stream counts of terms through the inverted index ``holders``, the items that have each term."""
    portion = max(1, CELLS // max(1, len(item_ids)))

    def add_scores(counts: pa.RecordBatch, heaps: list[list]) -> None:
        counts = counts.take(pc.sort_indices(counts["doc_id"]))
        lengths = [90 * n * n_documents // n_terms for n in counts["n_terms"].to_pylist()]
        norms = 8 * (np.array(lengths, np.int64) + 10)
        row = np.repeat(np.arange(len(counts)), counts["terms"].value_lengths().to_numpy(zero_copy_only=False))
        term = counts["terms"].flatten().to_numpy()
        times = counts["times"].flatten().to_numpy().astype(np.int64)
        gains = weights[term] * (10 ** 9 * times // (1000 * times + norms[row]))
        order = np.argsort(term, kind="stable")
        row, term, gains = row[order], term[order], gains[order]
        scores = np.zeros((len(counts), len(item_ids)), np.int64)
        borders = np.flatnonzero(np.diff(term, prepend=-1, append=-1))
        for a, b in zip(borders, borders[1:]):  # a term occurs once in a row, and an item once in a term's list
            scores[np.ix_(row[a:b], holders[term[a]])] += gains[a:b, None]
        ids = counts["doc_id"].to_numpy()
        for heap, column in zip(heaps, np.ascontiguousarray(scores.T)):
            for k in best_rows(column, top):
                entry = (int(column[k]), -int(ids[k]))
                if len(heap) < top:
                    heapq.heappush(heap, entry)
                elif entry > heap[0]:
                    heapq.heapreplace(heap, entry)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps: list[list] = [[] for _ in item_ids]
        for batch in batches:
            for at in range(0, len(batch), portion):
                add_scores(batch.slice(at, portion), heaps)
        held = [(k, -minus_id, score) for k, heap in enumerate(heaps) for score, minus_id in heap]
        item, doc_id, score = zip(*held) if held else ((), (), ())
        yield pa.RecordBatch.from_arrays([item_ids.take(pa.array(item, pa.int32())), pa.array(doc_id, pa.int64()), pa.array(score, pa.int64())],
                                         ["item_id", "doc_id", "score"])
    return search


def search_documents(documents: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents for each item, as ``item_id, rank, doc_id, score``.

    Terms are runs of digits, letters and characters beyond ASCII, with A-Z in
    lower case.  A rare term weighs more, and a term's repeats count for less the
    longer the document is.  Scores are whole numbers; ``rank`` runs from 1, and
    equal scores are ranked by ``doc_id``.  An item has fewer than ``top`` rows if
    fewer documents share a term with it.

    ``documents (doc_id, text)`` need whole numbers as ids.  Null and empty texts
    have no terms and are found by no item.  Rows without an id count in the
    frequencies only, repeated rows are documents of their own.  Rows of
    ``items (item_id, text)`` with the same id are one item.  Other columns are ignored.
    """
    small_batches(documents.sparkSession)
    wanted = saved(_item_terms(items), "items")
    size = wanted.agg(F.sum(F.size("terms"))).first()[0] or 0
    blocks = max(1, -(-size // BLOCK_TERMS))
    found = [_search_block(documents, wanted.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block), top) for block in range(blocks)]
    in_order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (reduce(DataFrame.unionAll, found).withColumn("rank", F.row_number().over(in_order)).where(F.col("rank") <= top)
            .select("item_id", "rank", "doc_id", "score"))


def _search_block(documents: DataFrame, wanted: DataFrame, top: int) -> DataFrame:
    """The heaps of every task for the items in ``wanted``, which are few enough to be held by all."""
    block = wanted.collect()
    numbers: dict[str, int] = {}
    holders: list[list[int]] = []
    for item, row in enumerate(block):
        for term in row.terms:
            if numbers.setdefault(term, len(holders)) == len(holders):
                holders.append([])
            holders[numbers[term]].append(item)
    vocabulary = {term.encode(): number for term, number in numbers.items()}
    counts = saved(documents.select("doc_id", "text").mapInArrow(_count_terms(vocabulary), COUNTS), "counts")
    totals = counts.agg(F.count_if(F.col("n_terms") > 0).alias("documents"), F.sum("n_terms").alias("terms")).first()
    holding = dict(counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([term_weight(totals.documents, holding.get(k, 0)) for k in range(len(holders))], np.int64)
    kind = wanted.schema["item_id"].dataType
    ids = pa.array([row.item_id for row in block], pa.string() if isinstance(kind, T.StringType) else None)
    search = _search(ids, [np.array(held) for held in holders], weights, totals.documents, totals.terms or 1, top)
    return (counts.where("doc_id is not null and size(terms) > 0")
            .mapInArrow(search, T.StructType().add("item_id", kind).add("doc_id", "long").add("score", "long")))


def documents_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search_documents(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))

"""Near-duplicate texts: an n-gram Jaccard join by MinHash banding.

1. Every text becomes its set of word n-grams (as 64-bit hashes) and a MinHash
   signature cut into bands; texts with equal sets are one *form* from here on.
2. Forms that agree in a band share a bucket.  Buckets with equal members are
   worked once.
3. Members of a bucket are dealt into blocks, and every pair of blocks is
   compared on the full n-gram sets in one task.  A task returns a row for each
   member, not for each pair, so a bucket of many thousand different texts is
   split over the cluster and its output stays in proportion to it.
4. Links are connected to classes, and copies inherit those of their form.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.llm.components import connected_components
from arrears.llm.corpus import read, saved, set_aside, sized, small_batches, values

# Members and n-grams of one block, which bound what a comparing task holds.
BLOCK_MEMBERS = 256
BLOCK_GRAMS = 200_000
MAX_HASHES = 128
# Words whose hash a worker remembers before it starts anew.
REMEMBERED_WORDS = 150_000

FORM = "form binary, n_grams int, bands array<long>"
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def choose_bands(threshold: float, recall: float, max_hashes: int = MAX_HASHES) -> tuple[int, int]:
    """The most rows a band can have (fewest false candidates) for the target recall.

    A pair of similarity s agrees in one of b bands of r rows with probability
    1 - (1 - s^r)^b; returns ``(bands, rows)`` with ``bands * rows`` at most
    ``max_hashes``.
    """
    best = (max_hashes, 1)
    for rows in range(1, max_hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log1p(-min(threshold, 0.9999) ** rows))
        if bands * rows > max_hashes:
            return best
        best = (bands, rows)
    return best


class WordHashes(dict):
    """Hash of each word, computed once per worker."""

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def gram_hashes(text: str | None, n: int, words: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of a text's lower-cased n-word sequences.

    A text of fewer than ``n`` words, but not none, is one sequence.
    """
    found = (text or "").lower().split()
    hashes = np.fromiter(map(words.__getitem__, found), np.uint64, len(found))
    if not found:
        return hashes
    width = min(n, len(found))
    rolled = hashes[:len(found) - width + 1].copy()
    for k in range(1, width):
        rolled = rolled * GOLDEN + hashes[k:len(found) - width + 1 + k]
    rolled ^= rolled >> np.uint64(31)
    rolled *= np.uint64(0xBF58476D1CE4E5B9)
    rolled ^= rolled >> np.uint64(29)
    return np.unique(rolled)


def form_of(grams: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(grams.tobytes())


def band_hashes(grams: np.ndarray, factors: np.ndarray, bands: int) -> list[int]:
    """One 64-bit hash for each band of the MinHash signature."""
    least = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(grams), 4096):
        np.minimum(least, (grams[at:at + 4096, None] * factors).min(axis=0), out=least)
    rows = len(factors) // bands
    return [xxhash.xxh3_64_intdigest(least[k * rows:(k + 1) * rows].tobytes(), seed=k) - 2 ** 63
            for k in range(bands)]


def _forms(n: int, bands: int, rows: int):
    @F.arrow_udf(FORM)
    def forms(texts: pa.Array) -> pa.Array:
        factors = np.random.default_rng(7).integers(0, 2 ** 63, bands * rows, np.uint64) * np.uint64(2) + np.uint64(1)
        words, out = WordHashes(), []
        for text in values(texts):
            grams = gram_hashes(text, n, words)
            out.append({"form": form_of(grams), "n_grams": len(grams),
                        "bands": band_hashes(grams, factors, bands)} if len(grams) else None)
        return pa.array(out, pa.struct([("form", pa.binary()), ("n_grams", pa.int32()), ("bands", pa.list_(pa.int64()))]))
    return forms


def _gram_lists(n: int):
    @F.arrow_udf("array<long>")
    def gram_lists(texts: pa.Array) -> pa.Array:
        words = WordHashes()
        return pa.array([gram_hashes(text, n, words).view(np.int64) for text in values(texts)], pa.list_(pa.int64()))
    return gram_lists


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many n-grams each two sets share, as a square matrix."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = held[column] > 1
    _, column = np.unique(column[common], return_inverse=True)
    owner = owner[common]
    shared = np.zeros((len(sets), len(sets)), np.float64)
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    width = max(1, 2_000_000 // len(sets))
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [first, first + width])
        held_by = np.zeros((len(sets), int(column[b - 1]) - first + 1), np.float32)
        held_by[owner[a:b], column[a:b] - first] = 1
        shared += held_by @ held_by.T
    return shared


def _compare(threshold: float):
    def compare(key: tuple, members: pa.Table) -> pa.Table:
        """Links among the members of two blocks, counted in the first band that a pair agrees in."""
        band, left, right = (x.as_py() for x in key[1:])
        first_rows = list({form: k for k, form in enumerate(members["form"].to_pylist())}.values())
        members = members.take(first_rows)
        forms = members["form"].to_pylist()
        sets = [np.asarray(x.values) for x in members["grams"]]
        sizes = np.array([len(s) for s in sets])
        shared = shared_counts(sets)
        linked = shared >= threshold * (sizes[:, None] + sizes - shared) - 1e-9
        block = members["block"].to_numpy()
        linked &= (block[:, None] != block) if left != right else ~np.eye(len(forms), dtype=bool)
        bands = np.array([x.values for x in members["bands"]]).reshape(len(forms), -1)
        for k in range(band):
            linked &= bands[:, None, k] != bands[None, :, k]
        copies = members["copies"].to_numpy()
        order = np.array(sorted(range(len(forms)), key=forms.__getitem__))
        nearest = np.empty(len(forms), np.int64)
        nearest[order] = np.arange(len(forms))
        while True:  # spread the first member of each connected set
            spread = np.minimum(nearest, np.where(linked, nearest, len(forms)).min(axis=1))
            if (spread == nearest).all():
                break
            nearest = spread
        rows = np.flatnonzero(linked.any(axis=1))
        return pa.table({"form": pa.array([forms[k] for k in rows], pa.binary()),
                         "near": pa.array([forms[order[nearest[k]]] for k in rows], pa.binary()),
                         "n_links": pa.array((linked @ copies)[rows], pa.int64())})
    return compare


def near_duplicates(documents: DataFrame, n: int = 5, threshold: float = 0.8, recall: float = 0.999) -> DataFrame:
    """The near-duplicate class of every document, and how many documents it is linked to.

    Two texts are linked when the Jaccard similarity of their sets of lower-cased
    ``n``-word sequences is at least ``threshold``; a linked pair at the
    threshold is found with probability ``recall``, a closer one with a higher.
    Returns one row per row of ``documents (doc_id, text)``:

    * ``doc_id``
    * ``class_id``: the smallest ``doc_id`` of the documents connected to it by links
    * ``n_links``: other documents linked to it, copies counted each

    A text without words (null, empty, white space) is linked to nothing and
    has its own id as class.  Repeated rows count as copies.  Rows with a null
    ``doc_id`` are compared too; a class of such rows only has a null id.
    Other columns are ignored.
    """
    signed, classes = _classes(documents, n, threshold, recall)
    return signed.select("doc_id", "form").join(classes, "form", "left").select(
        "doc_id", F.when(F.col("form").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))


def drop_near_duplicates(documents: DataFrame, n: int = 5, threshold: float = 0.8, recall: float = 0.999) -> DataFrame:
    """One document of each near-duplicate class, the one with the smallest ``doc_id``, with all its columns.

    Classes are those of ``near_duplicates``.  Texts without words are all kept.
    Of rows that repeat an id and its text, one stays.
    """
    signed, classes = _classes(documents, n, threshold, recall)
    repeated = signed.groupBy("doc_id", "text_hash").agg(F.count("*").alias("rows")).where("rows > 1")
    first = classes.where("is_first").select("sample.*").alias("f")
    same = F.col("f.doc_id").eqNullSafe(F.col("r.doc_id")) & (F.col("f.text_hash") == F.col("r.text_hash"))
    first = saved(first.join(repeated.alias("r"), same, "left").select(
        F.col("f.doc_id").alias("first_id"), F.col("f.text_hash").alias("first_hash"), F.col("rows").isNotNull().alias("repeated")), "first")
    aside, restored = set_aside(documents, ("doc_id",))
    hashed = aside.withColumn("text_hash", F.xxhash64(restored["text"]))
    chosen = F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("text_hash") == F.col("first_hash"))
    marked = hashed.join(sized(first), chosen, "left")
    wordless = ~F.coalesce(restored["text"], F.lit("")).rlike(r"(?U)\S")
    return (marked.where(wordless | ~F.col("repeated"))
            .union(marked.where("repeated").dropDuplicates(["doc_id", "text_hash"])).select(*restored.values()))


def _classes(documents: DataFrame, n: int, threshold: float, recall: float) -> tuple[DataFrame, DataFrame]:
    """The form of every row, and ``form, sample, is_first, class_id, n_links`` of every form."""
    small_batches(documents.sparkSession)
    bands, rows = choose_bands(threshold, recall)
    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    signed = saved(texts.select("doc_id", "text_hash", _forms(n, bands, rows)("text").alias("s"))
                   .select("doc_id", "text_hash", "s.*"), "signatures")
    forms = saved(signed.where("form is not null").groupBy("form").agg(
        F.min(F.struct("doc_id", "text_hash")).alias("sample"), F.min("doc_id").alias("least_id"), F.count("*").alias("copies"),
        F.first("n_grams").alias("n_grams"), F.first("bands").alias("bands")), "forms")
    links = saved(_links(texts, forms, n, threshold), "links")
    counts = links.groupBy("form").agg(F.sum("n_links").alias("n_links"))
    connected = connected_components(links.select(F.col("form").alias("a"), F.col("near").alias("b")))
    members = (forms.select("form", "sample", "least_id", "copies")
               .join(connected.withColumnRenamed("node", "form"), "form", "left")
               .join(counts, "form", "left")
               .withColumn("component", F.coalesce("component", "form")))
    first = members.groupBy("component").agg(F.min("least_id").alias("class_id"), F.min("sample").alias("first"))
    return signed, saved(members.join(first, "component").select(
        "form", "sample", (F.col("sample") == F.col("first")).alias("is_first"), "class_id",
        (F.col("copies") - 1 + F.coalesce("n_links", F.lit(0))).alias("n_links")), "classes")


def _links(texts: DataFrame, forms: DataFrame, n: int, threshold: float) -> DataFrame:
    """Rows ``form, near, n_links``: from each compared pair of blocks, a form with links there."""
    members = forms.select("form", "n_grams", F.posexplode("bands").alias("band", "bucket"))
    buckets = members.groupBy("band", "bucket").agg(
        F.count("*").alias("n"), F.sum("n_grams").alias("grams"),
        F.sum(F.xxhash64("form").cast("decimal(38,0)")).alias("who")).where("n > 1")
    # Of buckets with the same members the first band's does: no pair of them agrees in an earlier band.
    distinct = saved(buckets.groupBy("n", "who").agg(F.min(F.struct("band", "bucket", "grams")).alias("b"))
                     .select("b.band", "b.bucket", F.ceil(F.greatest(
                         F.col("n") / BLOCK_MEMBERS, F.col("b.grams") / BLOCK_GRAMS)).cast("int").alias("blocks")), "buckets")
    dealt = members.join(distinct, ["band", "bucket"]).select(
        "form", "band", "bucket", "blocks", F.pmod(F.xxhash64("form", "bucket"), "blocks").cast("int").alias("block"))
    wanted = saved(dealt.groupBy("form").agg(F.collect_list(F.struct("band", "bucket", "blocks", "block")).alias("places"))
                   .join(forms, "form").select("form", "sample.*", "copies", "bands", "places"), "places")
    same = F.col("t.doc_id").eqNullSafe(F.col("w.doc_id")) & (F.col("t.text_hash") == F.col("w.text_hash"))
    compared = (texts.alias("t").join(sized(wanted, 100_000).alias("w"), same)
                .select("form", "copies", "bands", "places", _gram_lists(n)("text").alias("grams"))
                .select("form", "copies", "bands", "grams", F.explode("places").alias("p"))
                .select("form", "copies", "bands", "grams", "p.*")
                .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
                .withColumn("left", F.least("block", "other")).withColumn("right", F.greatest("block", "other")))
    return compared.groupBy("bucket", "band", "left", "right").applyInArrow(
        _compare(threshold), "form binary, near binary, n_links long")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every document of the corpus."""
    return near_duplicates(read(spark, data_dir, "documents"))

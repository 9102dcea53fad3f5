"""Benchmark decontamination: documents that hold word windows of benchmark items.

A prefix-filtered set join.  A window of an item is contained in a document only
if all of its words are, so its rarest word alone is a sufficient prefix.

1. Count the items' words over all documents, which gives the order of rarity.
2. Join the documents' words with the rarest word of each window.  The word's
   position fixes where the window would begin; it must fit into the document.
3. Read the candidates' documents again and compare the windows word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.llm.corpus import read, saved, set_aside, sized

WINDOW = 13
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# What lies between words: ASCII other than digits and letters.
BETWEEN_CASED = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words(text: str | Column) -> Column:
    """The words of a text in their own case; none for a null text."""
    column = F.col(text) if isinstance(text, str) else text
    return F.array_remove(F.split(F.coalesce(column, F.lit("")), BETWEEN_CASED), "")


def lowered(part: Column) -> Column:
    """Words with A-Z lower-cased, joined by spaces."""
    return F.translate(F.array_join(part, " "), UPPER, LOWER)


def item_windows(benchmark: DataFrame, size: int) -> DataFrame:
    """``item_id, window_words, length, at, word``: each word of each different window of the items.

    An item of fewer than ``size`` words, but not none, is one window.
    """
    items = benchmark.select("item_id", F.split(lowered(words("text")), " ").alias("w")).where("w[0] <> ''")
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("w") - (size - 1)))
    return (items.select("item_id", F.explode(F.transform(starts, lambda k: F.slice("w", k, size))).alias("window_words"))
            .distinct().select("item_id", "window_words", F.size("window_words").alias("length"),
                               F.posexplode("window_words").alias("at", "word")))


def find_contamination(documents: DataFrame, benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """Add to ``documents`` the extent to which each text holds windows of benchmark items.

    Words are runs of digits, a-z and all characters beyond ASCII, after A-Z are
    lower-cased.  Adds ``n_words``, ``n_hit`` (words inside any occurrence of a
    window), ``items`` (ids, as text, of the items found, sorted) and
    ``contaminated``: at least a twentieth of the words are hit.  A null or
    empty text has no words; an item without words is never found; repeated
    documents and items are each taken as they are.  A null ``item_id`` marks
    words as hit but isn't listed.  Columns of those names are replaced; all
    others are kept as they are.
    """
    windows = saved(item_windows(benchmark, size), "windows")
    # Lower-casing all letters of a word only widens the search: equal words stay equal.
    spoken = (documents.select(F.xxhash64("text").alias("text_hash"), F.posexplode(words("text")).alias("position", "key"))
              .withColumn("key", F.lower("key")))
    keys = saved(windows.select(F.lower("word").alias("key")).distinct(), "keys")
    counted = saved(spoken.select("key").join(sized(keys), "key").groupBy("key").agg(F.count("*").alias("n")), "rarity")
    rarest = saved(windows.withColumn("key", F.lower("word")).join(counted, "key", "left")
                   .groupBy("item_id", "window_words", "length")
                   .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "at", "key")).alias("r"))
                   .where("r.n > 0").groupBy("window_words", "length", "r.key", "r.at")
                   .agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
                   .withColumn("window", F.xxhash64("window_words")), "rarest")
    # Where a window might begin; the same text is looked at once.
    possible = saved(spoken.join(sized(rarest.select("key", "at", "length", "window")), "key")
                     .where("position >= at").select("text_hash", (F.col("position") - F.col("at")).alias("start"), "window")
                     .distinct(), "possible")
    compared = (possible.join(sized(rarest.select("window", "window_words", "length", "item_ids")), "window")
                .groupBy("text_hash").agg(F.collect_list(F.struct("start", "length", "window_words", "item_ids")).alias("possible")))
    return _verify(documents, saved(compared, "compared"))


def _verify(documents: DataFrame, compared: DataFrame) -> DataFrame:
    """Keep the possible occurrences whose words all agree, and sum them up by document.

    Only texts with possible occurrences are sent to these; the others stay where
    they are read.
    """
    aside, restored = set_aside(documents, (), ("n_words", "n_hit", "items", "contaminated"))
    hashed = aside.withColumn("text_hash", F.xxhash64(restored["text"]))
    hashes = sized(compared.select("text_hash"))
    spelled = words(restored["text"])

    def true_hits(spoken: Column) -> Column:
        return F.struct(F.size(spoken).cast("long").alias("n_words"), F.filter("possible", lambda p: (
            (p.start + p.length <= F.size(spoken))
            & (lowered(F.slice(spoken, p.start + 1, p.length)) == F.array_join(p.window_words, " ")))).alias("hits"))

    checked = (hashed.join(hashes, "text_hash", "left_semi").join(compared, "text_hash")
               .withColumn("seen", F.transform(F.array(spelled), true_hits)[0]))
    hits = F.col("seen.hits")
    hit = F.size(F.array_distinct(F.flatten(F.transform(hits, lambda h: F.sequence(h.start, h.start + h.length - 1)))))
    with_hits = checked.select(
        *restored.values(), F.col("seen.n_words").alias("n_words"), hit.cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.transform(hits, lambda h: h.item_ids)))).alias("items"))
    without = hashed.join(hashes, "text_hash", "left_anti").select(
        *restored.values(), F.size(spelled).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_hit"),
        F.array().cast("array<string>").alias("items"))
    return with_hits.unionAll(without).withColumn("contaminated", F.expr("n_hit > 0 and 20 * n_hit >= n_words"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extent of benchmark text in every document."""
    found = find_contamination(read(spark, data_dir, "documents").select("doc_id", "text"),
                               read(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")

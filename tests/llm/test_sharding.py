"""Shards against their law, on small tables that the tests make up."""

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from arrears.llm import sharding


def check(df, shards, tolerance=0.001):
    """Every row has a slot of its own, and every border lies as near to its place as one row allows."""
    rows = sharding.assign_shards(df, shards, tolerance).withColumn("bytes", sharding.size_in_bytes()).collect()
    assert len(rows) == df.count()
    slots, weight = defaultdict(list), Counter()
    for r in rows:
        slots[r.shard].append(r.slot)
        weight[r.shard] += r.bytes
    assert all(0 <= shard < shards and sorted(found) == list(range(len(found))) for shard, found in slots.items())
    total, before = sum(weight.values()), 0
    for shard in range(shards - 1):
        before += weight[shard]
        assert abs(before - total * (shard + 1) / shards) <= max(tolerance * total / shards, max(r.bytes for r in rows) / 2)
    return rows


def test_shards_are_equally_heavy_with_hot_texts_and_long_ones(spark):
    draw = random.Random(1)
    texts = ["x" * draw.randrange(200) for _ in range(1500)] + ["the same text" * 9] * 900 + [None] * 50 + [""] * 50 + ["é" * 4000]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    for shards in (1, 7, 40):
        check(df, shards)


def test_equal_texts_stay_together_where_borders_allow(spark):
    texts = [f"text {k // 3}" for k in range(6000)]
    rows = check(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 10)
    placed = defaultdict(set)
    for r in rows:
        placed[r.text].add(r.shard)
    assert sum(len(shards) > 1 for shards in placed.values()) <= 9


def test_odd_tables(spark):
    few = spark.createDataFrame([(1, "a"), (1, "a"), (None, None), (2, "")], "doc_id long, text string")
    clashing = few.withColumns({c: F.lit(7) for c in ("shard", "key", "piece", "own", "before", "size", "text_hash", "a b.c")})
    found = sharding.assign_shards(clashing, 40)
    assert found.columns == [c for c in clashing.columns if c != "shard"] + ["shard", "slot"]
    assert sorted((r.doc_id or 0, r.text or "", r.size) for r in found.collect()) == [(0, "", 7), (1, "a", 7), (1, "a", 7), (2, "", 7)]
    assert sharding.assign_shards(few.limit(0)).count() == 0


def test_numbering_in_pieces(spark, monkeypatch):
    monkeypatch.setattr(sharding, "PIECE_ROWS", 10)
    check(spark.range(1000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("ab"), (F.col("id") % 30).cast("int")).alias("text")), 4)

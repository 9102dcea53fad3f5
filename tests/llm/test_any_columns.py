"""All operators on tables that have their internal names as columns, and the pipeline, on made-up texts."""

import glob
import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from arrears.llm import (byte_bpe, decontamination, near_duplicates, page_text, personal_data, quality_classifier, sharding,
                         token_alignment, toxicity)
from arrears.session import checkpoint_root

NAMES = ["_id", "_repeated", "_hash", "text_hash", "_possible", "shared", "_page", "_own", "page", "_text", "_found", "_sizes", "found",
         "possible", "seen", "repeated", "first_id", "first_hash", "key", "size", "id_hash", "piece", "own", "before", "row", "label", "form"]
FOLDER = os.environ.get("TOKENIZER_DIR", "")


def test_callers_columns_stay(spark):
    texts = ["one two three four five six", None, "", "one two three four five six", "ann@example.org"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumns({c: F.lit(f"my {c}") for c in NAMES})
    labelled = spark.createDataFrame([(1, "good words", 1), (2, "bad words", 0)], "doc_id long, text string, label int")
    items = spark.createDataFrame([("i", "two three")], "item_id string, text string")
    pages = df.withColumnRenamed("text", "html").withColumn("url", F.lit("http://h/a"))
    results = {
        "toxicity": (toxicity.score_toxicity(df, labelled), 5), "quality": (quality_classifier.score_quality(df, labelled), 5),
        "copies": (near_duplicates.drop_near_duplicates(df), 4), "benchmark": (decontamination.find_contamination(df, items), 5),
        "spans": (personal_data.find_personal_data(df), 5), "mask": (personal_data.mask_personal_data(df), 5),
        "pages": (page_text.extract_text(pages), 5), "shards": (sharding.assign_shards(df, 2), 5)}
    if FOLDER:
        results["tokens"] = byte_bpe.encode(df, os.path.join(FOLDER, byte_bpe.RANKS)), 5
        results["alignment"] = token_alignment.align(df, *(os.path.join(FOLDER, f) for f in (token_alignment.BYTE_LEVEL, token_alignment.PIECES))), 5
    for name, (result, n) in results.items():
        rows = result.collect()
        assert len(rows) == n and all(r[c] == f"my {c}" for r in rows for c in NAMES), name


@pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")
def test_pipeline_keeps_clean_texts_once_and_leaves_no_tables(spark, tmp_path):
    draw = random.Random(5)
    words = [f"word{k}" for k in range(400)]
    texts = [" ".join(draw.choices(words, k=80)) for _ in range(60)]
    item = " ".join(draw.choices(words, k=30))
    odd = [texts[0], texts[1] + " more", item, None, "", f"{texts[2]} ann@example.org"]
    rows = [(k, text, "en", "web", len(text or "")) for k, text in enumerate(texts + odd)] + [(0, texts[0], "en", "web", len(texts[0]))]
    tables = {"documents": spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").withColumn("_id", F.lit(1)),
              "labels": spark.createDataFrame([(k, 1, 0) for k in range(60)], "doc_id long, quality int, toxic int"),
              "benchmark": spark.createDataFrame([("i", item)], "item_id string, text string")}
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
        table.limit(0).write.parquet(f"{tmp_path}/empty/{name}.parquet")
    folder = checkpoint_root(spark).removeprefix("file:") + "/arrears"
    before = set(glob.glob(f"{folder}/*/*"))
    kept = corpus_pipeline.run(spark, str(tmp_path))
    assert len(set(glob.glob(f"{folder}/*/*")) - before) == 1
    # Gone: a copy of 0 and its repeated row, 61 (close to 1), 62 (a benchmark item) and 65 (close to 2).
    assert sorted(r.doc_id for r in kept.collect()) == [*range(60), 63, 64]
    assert {r.doc_id: r.n_tokens for r in kept.where("doc_id >= 60").collect()} == {63: 0, 64: 0}
    assert corpus_pipeline.run(spark, f"{tmp_path}/empty").count() == 0

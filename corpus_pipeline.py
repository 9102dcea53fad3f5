"""The corpus pipeline: from raw documents to token ids, in stages that are each written and read again.

Every stage is a function of ``(spark, docs, data_dir)``.  All but the last return
the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.llm import byte_bpe, decontamination, near_duplicates, personal_data, toxicity
from arrears.llm.corpus import read, saved, scratch_tables
from arrears.session import fresh_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose toxicity is 0.3 or more."""
    labelled = toxicity.labelled_texts(docs, read(spark, data_dir, "labels"))
    return toxicity.score_toxicity(docs, labelled).where("toxicity < 0.3").select(*docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.drop_near_duplicates(docs)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that consist of benchmark items to a twentieth or more."""
    found = decontamination.find_contamination(docs, read(spark, data_dir, "benchmark"))
    return found.where("not contaminated").select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind; ``n_chars`` follows the new text."""
    return personal_data.mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every remaining document."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS)
    return byte_bpe.encode(docs, ranks).select(
        "doc_id", "lang", "source", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_text),
    ("personal_data", mask_personal_data),
    ("byte_bpe", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the documents of ``data_dir`` through all stages; only the last one's result stays in the shared folder.

    Null and empty texts pass every stage and have no token ids.  Of documents that
    repeat, one stays.
    """
    docs = read(spark, data_dir, "documents")
    with scratch_tables(spark):
        for name, stage in STAGES[:-1]:
            docs = saved(stage(spark, docs, data_dir), f"pipeline-{name}")
        name, stage = STAGES[-1]
        tokens, path = stage(spark, docs, data_dir), fresh_dir(spark, f"pipeline-{name}")
        tokens.write.parquet(path)
    return spark.read.schema(tokens.schema).parquet(path)

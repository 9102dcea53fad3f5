"""Language-model scores: the probability of a text summed over all ways to cut it into subwords.

The pieces come from an existing subword vocabulary; their unigram
probabilities are estimated here, from how often the pieces occur in the
training texts.  A forward recursion in log space adds up every segmentation of
a word, so the score doesn't hang on one choice of pieces.

Every different word is looked at once for the whole corpus.  The commonest
words, a bounded number, are sent to all executors; the many rare ones are
joined by a shuffle, which moves only the few tokens that they make up.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.llm.corpus import id_remainder, read, saved

VOCABULARY = "piece_bpe_32k.model"
WORD_START = "▁"
# Words whose counts and probabilities every executor holds.
COMMON_WORDS = 200_000
FLUSH_WORDS = 400_000
LONGEST_PIECE = 16

LOWER = bytes(range(256)).lower()


def words_of(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z lower-cased."""
    return (text or b"").lower().split()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``word, n_all, n_train``: occurrences in all and in training texts, summed within a partition."""
    held = (Counter(), Counter())

    def flush() -> pa.RecordBatch:
        names = list(held[0].keys() | held[1].keys())
        train = [held[1][w] for w in names]
        rows = pa.record_batch({"word": pa.array(names, pa.binary()),
                                "n_all": pa.array([held[0][w] + n for w, n in zip(names, train)], pa.int64()),
                                "n_train": pa.array(train, pa.int64())})
        held[0].clear()
        held[1].clear()
        return rows

    for batch in batches:
        for text, train in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["train"].to_pylist()):
            held[train].update(words_of(text))
            if len(held[0]) + len(held[1]) > FLUSH_WORDS:
                yield flush()
    yield flush()


@cache
def load_vocabulary(path: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=path)


def readable(word: bytes) -> str:
    return word.decode("utf-8", "replace")


def _count_pieces(path: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Occurrences of every piece in the training texts, from those of the words."""
        vocabulary, held = load_vocabulary(path), Counter()
        for batch in batches:
            pieces = vocabulary.encode([readable(w) for w in batch["word"].to_pylist()], num_threads=1)
            for ids, n in zip(pieces, batch["n_train"].to_pylist()):
                for piece in ids:
                    held[piece] += n
        yield pa.record_batch({"piece": pa.array(list(held), pa.int32()), "n": pa.array(list(held.values()), pa.int64())})
    return count


def piece_scores(vocabulary: sentencepiece.SentencePieceProcessor, counts: dict[int, int],
                 n_texts: int) -> tuple[dict[str, float], float, float]:
    """Log probability of every piece, of an unknown character and of a text's end.

    Each piece counts once more than it was seen, so none is impossible.  An
    unknown character is spelled by the vocabulary's byte pieces, here as one
    event with the probability of three such pieces.
    """
    total = math.log(sum(counts.values()) + vocabulary.get_piece_size() + n_texts + 1)
    scores, spelled = {}, 0
    for piece in range(vocabulary.get_piece_size()):
        if vocabulary.is_byte(piece):
            spelled += counts.get(piece, 0) + 1
        elif not vocabulary.is_control(piece) and not vocabulary.is_unknown(piece):
            scores[vocabulary.id_to_piece(piece)] = math.log(counts.get(piece, 0) + 1) - total
    return scores, 3 * (math.log((spelled or 1) / 256) - total), math.log(n_texts + 1) - total


def word_log_probability(word: str, scores: dict[str, float], unknown: float) -> float:
    """Log of the summed probability of all segmentations of a word, by forward recursion."""
    marked = WORD_START + word
    reached = [0.0] + [-math.inf] * len(marked)
    for end in range(1, len(marked) + 1):
        ways = [reached[end - 1] + unknown] if marked[end - 1:end] not in scores else []
        for start in range(max(0, end - LONGEST_PIECE), end):
            score = scores.get(marked[start:end])
            if score is not None:
                ways.append(reached[start] + score)
        best = max(ways)
        reached[end] = best if len(ways) == 1 else best + math.log(sum([math.exp(way - best) for way in ways]))
    return reached[-1]


def _word_scores(scores):
    @F.arrow_udf("double")
    def word_scores(words: pa.Array) -> pa.Array:
        known, unknown, _ = scores.value
        return pa.array([word_log_probability(readable(w), known, unknown) for w in words.to_pylist()], pa.float64())
    return word_scores


TEXT = ("log_p double, log_counts double, n_tokens long, n_known long, "
        "rare array<struct<word:binary,n:int>>")


def _score_common(common):
    @F.arrow_udf(TEXT)
    def score_common(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Sums over the common words of each text, and its rare words with their counts."""
        table = common.value
        kind = pa.struct([("log_p", pa.float64()), ("log_counts", pa.float64()), ("n_tokens", pa.int64()),
                          ("n_known", pa.int64()),
                          ("rare", pa.list_(pa.struct([("word", pa.binary()), ("n", pa.int32())])))])
        for batch in batches:
            out = []
            for text in batch.cast(pa.binary()).to_pylist():
                words = words_of(text)
                log_p = log_counts = 0.0
                known, rare = 0, []
                for word, n in Counter(words).items():
                    entry = table.get(word)
                    if entry is None:
                        rare.append({"word": word, "n": n})
                    else:
                        log_p += n * entry[0]
                        log_counts += n * entry[1]
                        known += n * (entry[1] > 0)
                out.append({"log_p": log_p, "log_counts": log_counts, "n_tokens": len(words), "n_known": known, "rare": rare})
            yield pa.array(out, kind)
    return score_common


def score_texts(documents: DataFrame, train: str, vocabulary_path: str) -> DataFrame:
    """Add language-model scores to ``documents (doc_id, text)``, learned from rows where ``train`` holds.

    Adds ``n_tokens`` (words and one end), ``n_known`` (those seen in training),
    ``train_tokens``, ``base_score`` (log10 probability under add-one word
    counts) and ``score`` (log10 probability of the text as a sequence of
    subwords).  A null or empty text is an end alone.  Repeated rows are scored
    each, and counted each in training.  Other columns are left out.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", "text", F.expr(train).alias("train"))
    counted = saved(texts.select("text", "train").mapInArrow(_count_words, "word binary, n_all long, n_train long")
                    .groupBy("word").agg(F.sum("n_all").alias("n_all"), F.sum("n_train").alias("n_train")), "words")
    n_texts = texts.where("train").count()
    n_words, distinct = counted.agg(F.coalesce(F.sum("n_train"), F.lit(0)), F.expr("count_if(n_train > 0)")).first()
    total, kinds = n_words + n_texts, distinct + (n_texts > 0)

    pieces = {row.piece: row.n for row in counted.where("n_train > 0").select("word", "n_train")
              .mapInArrow(_count_pieces(vocabulary_path), "piece int, n long").groupBy("piece").agg(F.sum("n").alias("n")).collect()}
    scores = piece_scores(load_vocabulary(vocabulary_path), pieces, n_texts)
    table = saved(counted.select("word", "n_all", F.log10(F.col("n_train") + 1.0).alias("log_count"),
                                 _word_scores(spark.sparkContext.broadcast(scores))("word").alias("log_p")), "words")
    common = spark.sparkContext.broadcast({bytes(row.word): (row.log_p, row.log_count) for row in
                                           table.orderBy(F.desc("n_all"), "word").limit(COMMON_WORDS).collect()})
    scored = saved(texts.select("doc_id", "train", F.monotonically_increasing_id().alias("row"),
                                _score_common(common)("text").alias("s")).select("doc_id", "train", "row", "s.*"), "texts")
    rare = (scored.select("row", F.explode("rare").alias("r")).select("row", "r.*").join(table, "word")
            .groupBy("row").agg(F.sum(F.col("n") * F.col("log_p")).alias("rare_p"),
                                F.sum(F.col("n") * F.col("log_count")).alias("rare_counts"),
                                F.sum(F.when(F.col("log_count") > 0, F.col("n")).otherwise(0)).alias("rare_known")))
    tokens = F.col("n_tokens") + 1
    zero = F.lit(0.0)
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "train", tokens.alias("n_tokens"),
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0)) + F.lit(int(n_texts > 0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("log_counts") + F.coalesce("rare_counts", zero) + F.lit(math.log10(n_texts + 1))
         - tokens * F.lit(math.log10(total + kinds + 1))).alias("base_score"),
        ((F.col("log_p") + F.coalesce("rare_p", zero) + F.lit(scores[2])) / F.lit(math.log(10))).alias("score"))


def language_model_scores(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Score of every document under a model learned from six sevenths of the ids.

    ``tokenizer_dir`` holds the vocabulary; it defaults to the environment
    variable ``TOKENIZER_DIR`` and must be the same folder on all machines.
    """
    held_out = id_remainder("doc_id", 7) == 2
    documents = read(spark, data_dir, "documents").select("doc_id", "text", (~held_out).alias("learned"))
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    return score_texts(documents, "learned", path).select(
        "doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")

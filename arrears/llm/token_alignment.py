"""Alignment of two tokenizers: where their tokens end together, and which tokens meet there.

Both token lists of a text are ascending lists of byte offsets, merged like two
sorted lists: the pointer at the smaller offset moves on, and where the offsets are
equal both tokens end together.  All texts of a batch are merged in lockstep.  One
state vector holds the pointers of every text, each step moves all of them at once,
and texts that have ended leave the vector.  Long texts are cut into lanes of
``LANE_BYTES``, which are merged side by side, so that no text holds up the others.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arrears.llm.corpus import read, saved, set_aside, sized, small_batches

BYTE_LEVEL, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"
LANE_BYTES = 512
# Texts are encoded together up to this many characters.
PORTION = 500_000

ALIGNMENT = "struct<n_a: long, n_b: long, n_groups: long, groups: string, links: array<struct<a: int, b: int, n: int>>>"
LINK = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("n", pa.int32())])


def byte_of_character() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable bytes stand for themselves; the others follow from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


@cache
def load_byte_level(path: str) -> tuple[tokenizers.Tokenizer, list[bytes]]:
    """A byte-level tokenizer and the bytes of its tokens."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use all cores
    tokenizer = tokenizers.Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    byte = byte_of_character()
    special = {token.content for token in tokenizer.get_added_tokens_decoder().values()}
    strings = [b""] * tokenizer.get_vocab_size()
    for token, number in tokenizer.get_vocab().items():
        strings[number] = token.encode() if token in special else bytes(map(byte.__getitem__, token))
    return tokenizer, strings


@cache
def load_pieces(path: str) -> tuple[sentencepiece.SentencePieceProcessor, list[bytes]]:
    """A tokenizer of pieces with byte fallback and the bytes of its tokens."""
    pieces = sentencepiece.SentencePieceProcessor(model_file=path)
    return pieces, [bytes([int(pieces.id_to_piece(k)[3:-1], 16)]) if pieces.is_byte(k)
                    else pieces.id_to_piece(k).replace("▁", " ").encode() for k in range(pieces.get_piece_size())]


def common_ends(ends_a: np.ndarray, ends_b: np.ndarray, lane_bytes: int = LANE_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """Positions in two ascending lists of offsets at which they hold the same offset.

    The offsets of all texts may lie in one list each, every text after the one before.
    """
    if not len(ends_a) or not len(ends_b):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    borders = np.arange(0, max(ends_a[-1], ends_b[-1]) + lane_bytes, lane_bytes)
    first_a, first_b = np.searchsorted(ends_a, borders, "right"), np.searchsorted(ends_b, borders, "right")
    # One column for each lane: the pointers and where they stop.
    state = np.stack((first_a[:-1], first_b[:-1], first_a[1:], first_b[1:]))
    links = []
    while True:
        state = state[:, (state[0] < state[2]) & (state[1] < state[3])]
        if not state.shape[1]:
            break
        at_a, at_b = ends_a[state[0]], ends_b[state[1]]
        links.append(state[:2, at_a == at_b])
        state[0] += at_a <= at_b
        state[1] += at_b <= at_a
    linked = np.concatenate(links, axis=1) if links else np.zeros((2, 0), np.int64)
    return tuple(linked[:, np.argsort(linked[0])])


@cache
def _digits(size: int) -> np.ndarray:
    """Each number below ``size`` as ASCII digits with zero bytes before them, and room for a sign after."""
    width = len(str(size))
    numbers = np.arange(size)
    table = np.zeros((size, width + 1), np.uint8)
    for k in range(width):
        table[:, width - 1 - k] = np.where((numbers >= 10 ** k) | (k == 0), 48 + numbers // 10 ** k % 10, 0)
    return table


def group_strings(ids_a: np.ndarray, ids_b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray, groups: np.ndarray) -> list[str]:
    """The alignment of each text as text: ``a1,a2|b1;a3|b2,b3``, groups of ids between common ends.

    ``last_a`` and ``last_b`` are the last tokens of all groups, ``groups`` the number of groups in each text.
    """
    count_a, count_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
    before = np.cumsum(count_a + count_b) - count_a - count_b
    ids = np.empty(len(ids_a) + len(ids_b), np.int64)
    ids[np.arange(len(ids_a)) + np.repeat(before - (last_a + 1 - count_a), count_a)] = ids_a
    ids[np.arange(len(ids_b)) + np.repeat(before + count_a - (last_b + 1 - count_b), count_b)] = ids_b
    written = _digits(1 << 17)[ids]
    written[:, -1] = ord(",")
    written[before + count_a - 1, -1] = ord("|")
    written[before + count_a + count_b - 1, -1] = ord(";")
    ends = np.concatenate(([0], np.cumsum(np.count_nonzero(written, axis=1))))
    tokens = np.concatenate(([0], np.cumsum(count_a + count_b)))[np.concatenate(([0], np.cumsum(groups)))]
    whole = written[written != 0].tobytes().decode("ascii")
    return [whole[a:max(a, b - 1)] for a, b in zip(ends[tokens].tolist(), ends[tokens[1:]].tolist())]


def align_texts(texts: list[str | None], byte_level: tuple, pieces: tuple) -> pa.Array:
    """The alignment of each text, from the two tokenizers with the bytes of their tokens."""
    (encoder_a, strings_a), (encoder_b, strings_b) = byte_level, pieces
    spaced = [f" {text}" if text else "" for text in texts]
    found_a = [e.ids for e in encoder_a.encode_batch_fast(spaced, add_special_tokens=False)]
    found_b = encoder_b.encode([text or "" for text in texts], num_threads=1)
    for k, text in enumerate(spaced):
        whole = text.encode()
        if not text or b"".join(map(strings_a.__getitem__, found_a[k])) != whole or b"".join(map(strings_b.__getitem__, found_b[k])) != whole:
            found_a[k], found_b[k] = [], []
    n_a, n_b = (np.array(list(map(len, found)), np.int64) for found in (found_a, found_b))
    ids_a, ids_b = (np.fromiter((i for ids in found for i in ids), np.int64, n.sum()) for found, n in ((found_a, n_a), (found_b, n_b)))
    length_a, length_b = (np.fromiter(map(len, strings), np.int64, len(strings)) for strings in (strings_a, strings_b))
    # The texts lie one after the other; every one ends with a common end.
    last_a, last_b = common_ends(np.cumsum(length_a[ids_a]), np.cumsum(length_b[ids_b]))
    text_of = np.searchsorted(np.cumsum(n_a), last_a, "right")
    groups = np.bincount(text_of, minlength=len(texts))
    pairs = (text_of * (1 << 40)) + ids_a[last_a] * (1 << 20) + ids_b[last_b]
    pairs, times = np.unique(pairs, return_counts=True)
    offsets = np.searchsorted(pairs, np.arange(len(texts) + 1) * (1 << 40))
    linked = pa.StructArray.from_arrays([pa.array(x, pa.int32()) for x in ((pairs >> 20) & 0xFFFFF, pairs & 0xFFFFF, times)], fields=list(LINK))
    return pa.StructArray.from_arrays(
        [pa.array(n_a), pa.array(n_b), pa.array(groups, pa.int64()), pa.array(group_strings(ids_a, ids_b, last_a, last_b, groups), pa.string()),
         pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), linked)], ["n_a", "n_b", "n_groups", "groups", "links"])


def _portions(texts: pa.Array) -> Iterator[list[str | None]]:
    """The batch's texts in small parts, so that a worker holds few tokens at once."""
    part, size = [], 0
    for text in texts:
        part.append(text.as_py())
        size += len(part[-1] or "")
        if size >= PORTION:
            yield part
            part, size = [], 0
    yield part


def align(documents: DataFrame, byte_level_path: str, pieces_path: str, column: str = "text") -> DataFrame:
    """Add ``alignment`` to ``documents``: how the tokens of two tokenizers lie on each text.

    Tokenizer A is byte-level BPE and reads a space before the text, because
    tokenizer B, of pieces with byte fallback, adds one itself.  Special tokens
    are ordinary text.  The paths must be valid on every machine.

    * ``n_a``, ``n_b``: tokens
    * ``n_groups``: places at which a token of A and one of B end together
    * ``groups``: the ids between these places, as ``a1,a2|b1;a3|b2,b3``
    * ``links``: the pairs of ids that end together, and how often

    A null or empty text has no tokens, nor has one that B changes before cutting
    it (such as doubled spaces or unusual forms of letters), as its bytes can't be
    compared.  A column named ``alignment`` is replaced; all others are kept.
    """
    small_batches(documents.sparkSession)

    @F.arrow_udf(ALIGNMENT)
    def alignment(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        byte_level, pieces = load_byte_level(byte_level_path), load_pieces(pieces_path)
        for batch in batches:
            yield pa.concat_arrays([align_texts(part, byte_level, pieces) for part in _portions(batch)])
    return documents.withColumn("alignment", alignment(column))


def link_strengths(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids is linked over all documents, as ``a, b, n, is_best``.

    ``is_best`` marks the pairs that hold the highest count of their B id.
    """
    counts = aligned.select(F.explode("alignment.links").alias("l")).groupBy("l.a", "l.b").agg(F.sum("l.n").alias("n"))
    return counts.withColumn("is_best", F.col("n") == F.max("n").over(Window.partitionBy("b")))


def score_links(aligned: DataFrame) -> DataFrame:
    """Add ``n_best`` and ``count_sum`` to aligned documents, and save them.

    ``n_best`` counts the links whose pair is the most frequent one of its B id in
    the corpus, ``count_sum`` adds up the pairs' counts over all links.
    """
    aside, restored = set_aside(aligned, (), ("n_best", "count_sum"))
    rows = saved(aside.withColumn("row", F.monotonically_increasing_id()), "aligned")
    own = rows.select("row", restored["alignment"])
    strengths = saved(link_strengths(own), "links")
    links = own.select("row", F.explode("alignment.links").alias("l")).select("row", "l.a", "l.b", F.col("l.n").alias("times"))
    sums = (links.join(sized(strengths), ["a", "b"]).groupBy("row")
            .agg(F.sum(F.when(F.col("is_best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum")))
    return (rows.join(sums, "row", "left")
            .select(*restored.values(), *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")]))


def aligned_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Numbers and digests of the alignment of every document.

    ``tokenizer_dir`` holds both tokenizers; it defaults to the environment
    variable ``TOKENIZER_DIR`` and must be the same folder on all machines.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    aligned = align(read(spark, data_dir, "documents").select("doc_id", "text"), os.path.join(folder, BYTE_LEVEL), os.path.join(folder, PIECES))
    digest = F.when(F.col("alignment.n_a") > 0, F.sha2(F.col("alignment.groups").cast("binary"), 256)).otherwise("")
    narrow = aligned.select("doc_id", "alignment", digest.alias("groups_sha256")).select(
        "doc_id", "groups_sha256", F.col("alignment.n_a").alias("n_a"), F.col("alignment.n_b").alias("n_b"),
        F.col("alignment.n_groups").alias("n_groups"), F.struct("alignment.links").alias("alignment"))
    return score_links(narrow).select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256")

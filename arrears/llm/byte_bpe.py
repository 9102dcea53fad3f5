"""Byte-level BPE: texts to token ids and back, from a file of ranked byte strings.

Pre-tokenisation runs on whole batches of texts at once, without a regular
expression.  Every character becomes a symbol of a small automaton (its class,
and what follows it), and each symbol is a function from state to state.
Functions are associative, so blocks of characters are composed side by side,
the states at block borders follow, and a second pass finds all states and with
them the borders of the pieces.  Each different piece is merged once.
"""

from __future__ import annotations

import base64
import os
import sys
import unicodedata
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.llm.corpus import read

# A piece goes to the pair merging whole.
WHOLE = r"(?s:.+)"
RANKS = "byte_bpe_multi_50k.tiktoken"
REMEMBERED_PIECES = 100_000

LETTER, NUMBER, SIGN, SPACE, BLANK = range(5)  # SPACE: U+0020; BLANK: other white space
ENDINGS = ("s", "t", "m", "d", "re", "ve", "ll")  # after an apostrophe, a piece of their own

# States: what the piece that is being read may still take.
CLOSED, WORD, DIGITS, SIGNS, BLANKS, LEAD, END_1, END_2 = range(8)
# Symbols: classes 0-2 as they are; an apostrophe before an ending of one or two
# letters; white space inside or at the end of a run; a run's last character
# before other text, which is a space (leads the next piece) or not (stands alone).
SHORT_END, LONG_END, RUN, LAST_SPACE, LAST_BLANK = range(3, 8)
N_STATES, N_SYMBOLS = 8, 8


@cache
def _automaton() -> tuple[np.ndarray, np.ndarray]:
    """Next state, and whether a piece begins, by symbol and state; symbols from 8 on begin a text."""
    after = np.zeros((N_SYMBOLS, N_STATES), np.uint8)
    begins = np.ones((N_SYMBOLS, N_STATES), bool)
    for symbol, state in ((LETTER, WORD), (NUMBER, DIGITS), (SIGN, SIGNS), (SHORT_END, END_1),
                          (LONG_END, END_2), (RUN, BLANKS), (LAST_SPACE, LEAD), (LAST_BLANK, CLOSED)):
        after[symbol] = state
    for symbol, state in ((LETTER, WORD), (NUMBER, DIGITS), (SIGN, SIGNS), (SHORT_END, SIGNS), (LONG_END, SIGNS)):
        for before in (state, LEAD):
            after[symbol, before], begins[symbol, before] = state, False
    begins[RUN, BLANKS] = False
    for before, state in ((END_2, END_1), (END_1, CLOSED)):
        after[LETTER, before], begins[LETTER, before] = state, False
    first = np.repeat(after[:, CLOSED:CLOSED + 1], N_STATES, axis=1)
    return np.vstack([after, first]), np.vstack([begins, np.ones_like(begins)])


@cache
def _compositions() -> tuple[np.ndarray, np.ndarray]:
    """All functions that sequences of symbols can amount to, and each one followed by each symbol.

    There are few, so a block of any length is summed up by one small number.
    Function 0 is the identity.
    """
    after, _ = _automaton()
    functions = [tuple(range(N_STATES))]
    number = {functions[0]: 0}
    followed = []
    for function in functions:  # grows while it is read
        row = []
        for symbol in range(len(after)):
            both = tuple(int(after[symbol, state]) for state in function)
            if both not in number:
                number[both] = len(functions)
                functions.append(both)
            row.append(number[both])
        followed.append(row)
    return np.array(functions, np.uint8), np.array(followed, np.uint16)


@cache
def character_classes() -> np.ndarray:
    """Class of every code point, from its Unicode category."""
    classes = np.full(sys.maxunicode + 1, SIGN, np.uint8)
    for point in range(sys.maxunicode + 1):
        kind = unicodedata.category(chr(point))[0]
        if kind == "L":
            classes[point] = LETTER
        elif kind == "N":
            classes[point] = NUMBER
        elif kind == "Z" or 9 <= point <= 13 or point == 0x85:
            classes[point] = BLANK
    classes[0x20] = SPACE
    return classes


def symbols_of(points: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The automaton's symbol of every character; ``first`` marks the first of each text."""
    classes = character_classes()[points]
    blank = classes >= SPACE
    opens = np.append(first[1:], True)  # the next character belongs to another text
    more = np.append(~blank[1:], False) & ~opens
    symbols = np.where(blank, np.where(more, np.where(classes == SPACE, LAST_SPACE, LAST_BLANK), RUN), classes).astype(np.uint8)
    marks = np.flatnonzero(points == ord("'"))
    near = [np.where(marks + k < len(points), points[np.minimum(marks + k, len(points) - 1)], 0) for k in (1, 2)]
    ends = np.cumsum(first)
    same = [ends[np.minimum(marks + k, len(points) - 1)] == ends[marks] for k in (1, 2)]
    for ending in ENDINGS:
        hit = (near[0] == ord(ending[0])) & same[0]
        if len(ending) == 2:
            hit &= (near[1] == ord(ending[1])) & same[1]
        symbols[marks[hit]] = SHORT_END if len(ending) == 1 else LONG_END
    return symbols + N_SYMBOLS * first.astype(np.uint8)


def piece_starts(points: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Positions at which a piece begins, found by composing transition functions."""
    after, begins = _automaton()
    functions, followed = _compositions()
    symbols = symbols_of(points, first)
    width = max(1, int(np.sqrt(len(symbols))))
    blocks = -(-len(symbols) // width)
    grid = np.zeros((blocks, width), np.uint8)
    grid.ravel()[:len(symbols)] = symbols
    columns = np.ascontiguousarray(grid.T)
    composed = np.zeros(blocks, np.uint16)
    for column in columns:
        composed = followed[composed, column]
    entry = np.zeros(blocks, np.uint8)
    for block in range(1, blocks):
        entry[block] = functions[composed[block - 1], entry[block - 1]]
    starts = np.empty((width, blocks), bool)
    state = entry
    for k, column in enumerate(columns):
        starts[k] = begins[column, state]
        state = after[column, state]
    return np.flatnonzero(starts.T.ravel()[:len(symbols)])


@cache
def load_ranks(path: str) -> dict[bytes, int]:
    """Byte string to id, from lines of base64 text and rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Pieces(dict):
    """Number of each different piece, whose ids are merged once and kept for the texts to come."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.merge = tiktoken.Encoding("pieces", pat_str=WHOLE, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.ids, self.ends = array("i"), array("q", [0])

    def __missing__(self, piece: bytes) -> int:
        self.ids.extend(self.merge(piece.decode("utf-8")))
        self.ends.append(len(self.ids))
        self[piece] = number = len(self)
        return number

    def forget_many(self) -> None:
        if len(self) >= REMEMBERED_PIECES:
            self.clear()
            self.ids, self.ends = array("i"), array("q", [0])

    def ids_of(self, found: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pieces in a row, and where each piece's ids begin, with their end at last."""
        self.forget_many()
        numbers = np.fromiter(map(self.__getitem__, found), np.int64, len(found))
        ends = np.array(self.ends)
        begins = ends[numbers]
        offsets = np.concatenate(([0], np.cumsum(ends[numbers + 1] - begins)))
        places = np.repeat(begins - offsets[:-1], np.diff(offsets)) + np.arange(offsets[-1])
        return np.array(self.ids, np.int32)[places], offsets


@cache
def load_pieces(path: str) -> Pieces:
    return Pieces(load_ranks(path))


@cache
def load_strings(path: str) -> pa.Array:
    """The byte string of every id."""
    ranks = load_ranks(path)
    strings = [b""] * (max(ranks.values()) + 1)
    for string, rank in ranks.items():
        strings[rank] = string
    return pa.array(strings, pa.binary())


def encode_texts(texts: list[bytes], pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in a row, and the offsets at which each text's ids begin and end."""
    whole = b"".join(texts)
    points = np.frombuffer(whole.decode("utf-8").encode("utf-32-le"), np.uint32)
    raw = np.frombuffer(whole, np.uint8)
    byte_at = np.append(np.flatnonzero((raw & 0xC0) != 0x80), len(raw))  # where each character's bytes begin
    text_at = np.concatenate(([0], np.cumsum([len(text) for text in texts])))
    first = np.zeros(len(points), bool)
    first[np.searchsorted(byte_at, text_at[:-1][np.diff(text_at) > 0])] = True
    starts = byte_at[piece_starts(points, first)] if len(points) else np.zeros(0, np.int64)
    cuts = np.append(starts, len(whole)).tolist()
    ids, offsets = pieces.ids_of([whole[a:b] for a, b in zip(cuts, cuts[1:])])
    return ids, offsets[np.searchsorted(starts, text_at)]


def _portions(batch: pa.Array, rows: int = 100) -> Iterator[pa.Array]:
    """The batch in small parts, so that a worker's memory doesn't depend on Spark's batch size."""
    for at in range(0, max(1, len(batch)), rows):
        yield batch.slice(at, rows)


def encode(documents: DataFrame, ranks_path: str, column: str = "text") -> DataFrame:
    """Add ``token_ids``, the byte-level BPE ids of ``column``, to ``documents``.

    ``ranks_path`` is a file that every machine can open.  A null or empty text
    has no ids.  Special tokens are ordinary text.  An existing column
    ``token_ids`` is replaced; all others are kept as they are.
    """
    @F.arrow_udf("array<int>")
    def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = load_pieces(ranks_path)
        for batch in batches:
            parts = []
            for portion in _portions(batch):
                ids, offsets = encode_texts([text or b"" for text in portion.cast(pa.binary()).to_pylist()], pieces)
                parts.append(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32())))
            yield pa.concat_arrays(parts)
    return documents.withColumn("token_ids", token_ids(column))


def decode(documents: DataFrame, ranks_path: str, column: str = "token_ids") -> DataFrame:
    """Add ``decoded``, the bytes that the ids in ``column`` stand for; null ids give no bytes."""
    @F.arrow_udf("binary")
    def decoded(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays([strings_of(portion) for portion in _portions(batch)])

    def strings_of(lists: pa.Array) -> pa.Array:
        lists = lists.fill_null([])
        # The strings of all ids lie in a row, so a text is a slice between two lists' borders.
        strings = load_strings(ranks_path).take(lists.flatten())
        borders = np.concatenate(([0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))))
        _, offsets, content = strings.buffers()
        ends = np.frombuffer(offsets, np.int32)[strings.offset:][borders]
        return pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(ends.astype(np.int32)), content])
    return documents.withColumn("decoded", decoded(column))


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of their decoded bytes.

    ``tokenizer_dir`` holds the ranks; it defaults to the environment variable
    ``TOKENIZER_DIR`` and must be the same folder on all machines.
    """
    ranks_path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS)
    encoded = encode(read(spark, data_dir, "documents").select("doc_id", "text"), ranks_path)
    return decode(encoded, ranks_path).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))

"""Sharding by histogram sort: equally heavy shards, found by counting and filled in one exchange.

Rows are ordered by a key of 32 hexadecimal digits, a hash of the text followed by
a hash of the id, so that equal texts lie side by side.  The borders between shards
are found without sorting anything:

1. Count the exact bytes of the rows that share the first digits of a key.
2. The running total shows between which two candidate borders each wanted border
   lies.  Where the nearer one misses it by more than the tolerance, count again,
   by more digits, inside that range only.
3. Send every row to its shard.

Only counts reach the driver, at most ``NARROW`` for each border that is still open.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arrears.llm.corpus import read, saved, set_aside, sized

SHARDS = 40
# Bytes that every row takes besides its text.
ROW_BYTES = 16
TEXT_DIGITS, KEY_DIGITS = 16, 32
# Digits by which the first and every later count divide a range.
WIDE, NARROW = 3, 2
# Rows that are numbered in one task.
PIECE_ROWS = 500_000
# Sorts behind all digits: the border after every key that begins with the digits before it.
BEHIND = "~"


def size_in_bytes(text: str = "text") -> Column:
    """UTF-8 bytes of a text, none for null, and ``ROW_BYTES``."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("long")


def _digits(number: Column) -> Column:
    return F.lpad(F.hex(number), 16, "0")


def _key() -> Column:
    return F.concat(_digits(F.col("text_hash")), _digits(F.col("id_hash")))


def _counts(rows: DataFrame, ranges: dict[str, int]) -> dict[str, list]:
    """Inside each range, ``part, bytes, is_one_text`` of its parts in order.

    A range is named by the digits its keys begin with; ``ranges`` has the number
    of digits that its parts are told apart by.
    """
    kinds: dict[tuple[int, int], list[str]] = {}
    for opened, digits in ranges.items():
        kinds.setdefault((len(opened), digits), []).append(opened)
    inside = [F.when(F.substring("key", 1, known).isin(opened),
                     F.struct(F.substring("key", 1, known).alias("opened"), F.substring("key", 1, digits).alias("part")))
              for (known, digits), opened in kinds.items()]
    counted = (rows.withColumn("key", _key()).withColumn("at", F.coalesce(*inside)).where("at is not null")
               .groupBy("at.opened", "at.part").agg(F.sum("size").alias("bytes"), F.min("text_hash").alias("least"),
                                                    F.max("text_hash").alias("most")))
    parts: dict[str, list] = {}
    for r in sorted(counted.collect()):
        parts.setdefault(r.opened, []).append((r.part, r.bytes, r.least == r.most))
    return parts


def find_borders(rows: DataFrame, shards: int, tolerance: float) -> list[str]:
    """Keys at which the shards after the first begin, from ``text_hash, id_hash, size`` of every row.

    A border misses its place by at most ``tolerance`` of a shard, or by half of
    the one row that lies across it.
    """
    total = rows.agg(F.sum("size")).first()[0] or 0
    allowed = tolerance * total / shards
    borders = {}
    # The borders sought in each range, the bytes before it and the digits to count by.
    opened = {"": (list(range(1, shards)), 0, WIDE)} if total and shards > 1 else {}
    while opened:
        counted = _counts(rows, {part: digits for part, (_, _, digits) in opened.items()})
        narrower: dict[str, tuple] = {}
        for part, (wanted, before, _) in opened.items():
            for border, (inner, held, at, one_text) in _places(wanted, before, counted[part], total / shards):
                place = border * total / shards
                if min(place - at, at + held - place) <= allowed or len(inner) == KEY_DIGITS:
                    borders[border] = inner if 2 * place <= 2 * at + held else inner + BEHIND
                else:
                    known = max(len(inner), TEXT_DIGITS) if one_text else len(inner)
                    narrower.setdefault(inner, ([], at, min(known + NARROW, KEY_DIGITS)))[0].append(border)
        opened = narrower
    return [borders[border] for border in sorted(borders)]


def _places(wanted: list[int], before: int, parts: list, width: float) -> Iterator[tuple]:
    """Every wanted border with the part it falls into, that part's bytes and those before it."""
    parts = iter(parts)
    inner, held, one_text = next(parts)
    for border in wanted:
        while border * width > before + held:
            following = next(parts, None)
            if following is None:
                break
            before += held
            inner, held, one_text = following
        yield border, (inner, held, before, one_text)


def assign_shards(documents: DataFrame, shards: int = SHARDS, tolerance: float = 0.001) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot``, the row's number in its shard, to ``documents (doc_id, text)``.

    All shards hold nearly the same number of bytes, counted as in
    ``size_in_bytes``: each border between two of them lies within ``tolerance``
    of a shard from where it should, or within half of the row that lies across
    it.  Slots run from 0 without gaps.

    Equal texts share a shard unless a border falls among them, so a text with more copies
    than a shard can hold fills several.  Null and empty texts are rows like others.  Rows that repeat
    both id and text stay together.  More shards than rows leave some empty.
    Columns named ``shard`` and ``slot`` are replaced; all others are kept.
    """
    aside, restored = set_aside(documents, ("doc_id", "text"), ("shard", "slot"))
    keyed = aside.withColumns({"text_hash": F.xxhash64(F.coalesce("text", F.lit(""))), "id_hash": F.xxhash64(F.lit(1), "doc_id"),
                               "size": size_in_bytes()})
    rows = saved(keyed.select("text_hash", "id_hash", "size"), "sizes")
    borders = find_borders(rows, shards, tolerance)

    shard = F.size(F.filter(F.array(*map(F.lit, borders)), lambda border: border <= _key())) if borders else F.lit(0)
    pieces = max(1, -(-rows.count() // (shards * PIECE_ROWS)))
    place = {"shard": shard.cast("int"), "piece": F.pmod("id_hash", F.lit(pieces))}
    # A shard is numbered in pieces: after the rows of all pieces before come those of its own.
    counts = saved(rows.withColumns(place).groupBy("shard", "piece").agg(F.count("*").alias("n")), "pieces")
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("piece")) - F.col("n")
    before = counts.select("shard", "piece", before.alias("before"))
    own = F.row_number().over(Window.partitionBy("shard", "piece").orderBy("text_hash", "id_hash"))
    return (keyed.withColumns(place).withColumn("own", own).join(sized(before), ["shard", "piece"])
            .select(*restored.values(), "shard", (F.col("before") + F.col("own") - 1).alias("slot")))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document of the corpus, dealt by bytes."""
    documents = read(spark, data_dir, "documents").select(
        "doc_id", "text", size_in_bytes().alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return assign_shards(documents).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                                           F.lit(None).cast("int").alias("grown_shard"))

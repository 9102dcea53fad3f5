"""Alignments against plain Python over all pairs of tokens, on texts that the tests make up."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from arrears.llm import token_alignment as ta

FOLDER = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")


def test_common_ends_equal_an_intersection():
    draw = random.Random(3)
    for lane in (1, 3, 512):
        for _ in range(200):
            a, b = (np.array(sorted(draw.sample(range(1, 60), draw.randrange(30))), np.int64) for _ in range(2))
            found = ta.common_ends(a, b, lane)
            assert a[found[0]].tolist() == b[found[1]].tolist() == sorted(set(a.tolist()) & set(b.tolist()))


def plain(text, byte_level, pieces):
    """Groups and linked pairs of one text, by the ends of its tokens."""
    ids = byte_level[0].encode(" " + text, add_special_tokens=False).ids, pieces[0].encode(text)
    ends = []
    for found, strings in zip(ids, (byte_level[1], pieces[1])):
        if b"".join(strings[i] for i in found) != (" " + text).encode():
            return [], []
        ends.append(np.cumsum([len(strings[i]) for i in found]).tolist())
    cuts = [0, *sorted(set(ends[0]) & set(ends[1]))]
    groups = [[[i for i, end in zip(ids[k], ends[k]) if a < end <= b] for k in (0, 1)] for a, b in zip(cuts, cuts[1:])]
    return groups, [(i, j) for i, x in zip(ids[0], ends[0]) for j, y in zip(ids[1], ends[1]) if x == y]


@needs_tokenizers
def test_alignment_and_strengths_equal_plain_counts(spark):
    byte_level, pieces = ta.load_byte_level(os.path.join(FOLDER, ta.BYTE_LEVEL)), ta.load_pieces(os.path.join(FOLDER, ta.PIECES))
    draw = random.Random(4)
    parts = ["the ", "misunder", "standing ", "ünï", "中文", "😀", "<|endoftext|>", "<s>", "<0x41>", ".\n", "\t", "1999 ", "'s ", "x", "ﬁ", "▁", "  "]
    texts = ["".join(draw.choices(parts, [9, 9, 9] + [2] * 10 + [9] + [.2] * 3, k=draw.randrange(1, 25))) for _ in range(400)]
    texts += [None, "", " ", "the same words " * 3000 + "end", texts[0], texts[0]]
    clashing = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumns({c: F.lit(1) for c in ("row", "a", "b", "n", "times", "l", "alignment", "n_best")})
    aligned = ta.align(clashing, os.path.join(FOLDER, ta.BYTE_LEVEL), os.path.join(FOLDER, ta.PIECES))
    rows = ta.score_links(aligned).collect()
    expected = {k: plain(text, byte_level, pieces) if text else ([], []) for k, text in enumerate(texts)}
    counts = Counter(pair for _, links in expected.values() for pair in links)
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    assert len(rows) == len(texts) and sum(bool(links) for _, links in expected.values()) > 200
    for r in rows:
        groups, links = expected[r.doc_id]
        assert r.alignment.groups == ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        assert (r.alignment.n_a, r.alignment.n_b) == tuple(sum(len(g[k]) for g in groups) for k in (0, 1))
        assert r.alignment.n_groups == len(groups) == len(links)
        assert {(x.a, x.b): x.n for x in r.alignment.links} == Counter(links)
        assert (r.n_best, r.count_sum) == (sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links))
        assert (r.row, r.a, r.b, r.n, r.times, r.l) == (1,) * 6


@needs_tokenizers
def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert ta.score_links(ta.align(empty, os.path.join(FOLDER, ta.BYTE_LEVEL), os.path.join(FOLDER, ta.PIECES))).count() == 0

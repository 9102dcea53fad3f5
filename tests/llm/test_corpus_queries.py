"""What each corpus query returns, column by column, against plain Python on small tables that the tests make up."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import pytest
import tiktoken

from arrears.llm import (byte_bpe, decontamination, language_model, lexical_search, near_duplicates, page_text, personal_data,
                         quality_classifier, quality_rules, sharding, token_alignment, toxicity)
from test_lexical_search import brute as ranked
from test_near_duplicates import brute_classes
from test_text_operators import SPLIT
from test_token_alignment import plain as aligned

FOLDER = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")
LOWER = {k: k + 32 for k in range(65, 91)}
draw = random.Random(8)
COMMON = [f"{a}{b}" for a in ("lo", "mar", "Ti", "ün", "sé") for b in ("ra", "ven", "t", "quo", "Λς", "mi7")]
ITEMS = {"long": " ".join(f"q{k}" for k in range(20)), "short": "Seven, short words", "none": "...", "null": None}


def made_up_texts():
    plain = [" ".join(draw.choices(COMMON, k=draw.randrange(5, 120))) for _ in range(150)]
    bad = [f"{text} {' '.join(draw.choices(['vile', 'Rotten', 'scum'], k=12))}" for text in plain[:60]]
    odd = [None, "", " \n ", "x", "中文 词", plain[0], plain[0], plain[1] + " more", f"A {ITEMS['long']} z", f"{plain[2]} {ITEMS['long'].upper()}",
           "seven SHORT words", "Line one\nLine one\n\n#$ |\nLine one", "a b c d e f a b c d e a b c d e",
           # Made-up personal data.
           "Mail ann.b@example.org. or +49 (30) 1234-5678, 10.0.0.7.1.2.3.4, 4111 1111 1111 1111, 999.1.1.1 and 4111 1111 1111 1112",
           "a@b a@b.c.d@e.f +1 2 3 +123456789", "<|endoftext|> it's  two\tspaces"]
    return plain + bad + odd


TEXTS = made_up_texts()
BY_ID = dict(enumerate(TEXTS))
PAGES = {f"<html><nav>Menu</nav><article><h1>Ça  &amp; {k}</h1><p>First <b>line</b>\n of {k}<p>Second</article><footer>End</footer></html>":
         f"Ça & {k}\nFirst line of {k}\nSecond" for k in range(5)} | {"": "", "<nav>Only a menu</nav>": ""}


def remainder(doc_id, divisor):
    return zlib.crc32(str(doc_id).encode()) % divisor


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    tables = {
        "documents": ([(k, text, "en", "web", len(text or "")) for k, text in BY_ID.items()], "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": ([(k, int(not 150 <= k < 210), int(150 <= k < 210)) for k in range(210)], "doc_id long, quality int, toxic int"),
        "benchmark": (list(ITEMS.items()), "item_id string, text string"),
        "pages": ([(k, f"http://h.example/{k}", html) for k, html in enumerate(PAGES)], "page_id long, url string, html string")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{path}/{name}.parquet")
    return path


def by_id(df):
    rows = df.collect()
    found = {r.doc_id: r for r in rows}
    assert len(rows) == len(found) and found.keys() == BY_ID.keys()
    return found


@pytest.mark.parametrize("query, divisor, rest, good", [(toxicity.toxicity_scores, 4, 2, range(150, 210)), (quality_classifier.quality_scores, 5, 0, range(150))])
def test_classifiers(spark, folder, query, divisor, rest, good):
    rows = by_id(query(spark, folder))
    for k, r in rows.items():
        assert r.held_out == (remainder(k, divisor) == rest) and 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3)
    unseen = [k for k in range(210) if rows[k].held_out]
    assert sum(rows[k].predicted == (k in good) for k in unseen) >= 0.8 * len(unseen)


def test_personal_data(spark, folder):
    kinds = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def holds(kind, found):
        digits = re.sub("[^0-9]", "", found)
        if kind == "ip":
            return all(int(part) <= 255 for part in found.split("."))
        if kind == "card":
            doubled = [int(d) if k % 2 == 0 else sum(map(int, str(2 * int(d)))) for k, d in enumerate(digits[::-1])]
            return 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15
    total = Counter()
    for k, r in by_id(personal_data.personal_data(spark, folder)).items():
        spans = [(kind, m.start(), m.end()) for kind, pattern in kinds.items() for m in re.finditer(pattern, BY_ID[k] or "") if holds(kind, m[0])]
        counts = Counter(kind for kind, _, _ in spans)
        total += counts
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(counts[kind] for kind in kinds)
        written = [f"{kind}:{a}:{b}" for kind, a, b in spans]
        assert r.base_sha256 == sha(",".join(written)) and set(written) <= set(r.spans.split(","))
    assert min(total[kind] for kind in kinds) > 0


def test_near_duplicates(spark, folder):
    found = near_duplicates.near_duplicate_classes(spark, folder).collect()
    assert sorted((r.doc_id, r.class_id, r.n_links) for r in found) == brute_classes(list(BY_ID.items()))


@needs_tokenizers
def test_token_ids(spark, folder):
    ranks = byte_bpe.load_ranks(os.path.join(FOLDER, byte_bpe.RANKS))
    reference = tiktoken.Encoding("reference", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    for k, r in by_id(byte_bpe.encoded_documents(spark, folder)).items():
        ids = reference.encode_ordinary(BY_ID[k] or "")
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), sha(",".join(map(str, ids))), sha(BY_ID[k] or ""))


@needs_tokenizers
def test_language_model(spark, folder):
    spoken = {k: re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER)) + ["\n"] for k, text in BY_ID.items()}
    counts = Counter(word for k, words in spoken.items() if remainder(k, 7) != 2 for word in words)
    total = sum(counts.values())
    for k, r in by_id(language_model.language_model_scores(spark, folder)).items():
        words = spoken[k]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (remainder(k, 7) == 2, len(words), sum(counts[w] > 0 for w in words), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words))
        assert -math.inf < r.score < 0


def test_page_texts(spark, folder):
    rows = page_text.extracted_pages(spark, folder).collect()
    assert sorted((r.page_id, r.url, r.text, r.n_chars) for r in rows) == [
        (k, f"http://h.example/{k}", text, len(text)) for k, text in enumerate(PAGES.values())]


def test_benchmark_passages(spark, folder):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    windows = {}
    for item, text in ITEMS.items():
        found = words(text)
        for at in range(max(1, len(found) - 12) if found else 0):
            windows.setdefault(tuple(found[at:at + 13]), set()).add(item)
    contaminated = 0
    for k, r in by_id(decontamination.contaminated_documents(spark, folder)).items():
        found, hit, items = words(BY_ID[k]), set(), set()
        for window, holders in windows.items():
            for at in range(len(found) - len(window) + 1):
                if tuple(found[at:at + len(window)]) == window:
                    hit.update(range(at, at + len(window)))
                    items |= holders
        dirty = bool(hit) and 20 * len(hit) >= len(found)
        contaminated += dirty
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == (len(found), len(hit), len(items), sha(",".join(sorted(items))), dirty)
    assert contaminated >= 3


def test_quality_measures(spark, folder):
    for k, r in by_id(quality_rules.quality_verdicts(spark, folder)).items():
        text = BY_ID[k] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = Counter(tuple(words[a:a + 5]) for a in range(len(words) - 4))
        repeated = {a + b for a in range(len(words) - 4) if windows[tuple(words[a:a + 5])] > 1 for b in range(5)}
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)
        assert not (failed and r.kept)


@needs_tokenizers
def test_aligned_tokens(spark, folder):
    tokenizers = [load(os.path.join(FOLDER, name)) for load, name in
                  ((token_alignment.load_byte_level, token_alignment.BYTE_LEVEL), (token_alignment.load_pieces, token_alignment.PIECES))]
    expected = {k: aligned(text, *tokenizers) if text else ([], []) for k, text in BY_ID.items()}
    counts = Counter(link for _, links in expected.values() for link in links)
    best = {b: max(n for (_, other), n in counts.items() if other == b) for b in {b for _, b in counts}}
    for k, r in by_id(token_alignment.aligned_documents(spark, folder)).items():
        groups, links = expected[k]
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (*(sum(len(g[side]) for g in groups) for side in (0, 1)), len(groups), len(links))
        assert (r.n_best, r.count_sum) == (sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links))
        assert r.groups_sha256 == (sha(written) if groups else "")


def test_ranked_documents(spark, folder):
    found = lexical_search.documents_for_items(spark, folder).collect()
    assert {(r.item_id, r["rank"], r.doc_id, r.score) for r in found} == ranked(list(BY_ID.items()), list(ITEMS.items())) and found


def test_shards(spark, folder):
    rows = by_id(sharding.sharded_documents(spark, folder))
    slots, held = {}, Counter()
    for k, r in rows.items():
        data = (BY_ID[k] or "").encode()
        assert (r["size"], r.text_crc32, r.law, r.grown_shard) == (len(data) + 16, zlib.crc32(data), "bytes", None)
        slots.setdefault(r.shard, []).append(r.slot)
        held[r.shard] += r["size"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) <= set(range(40))
    largest = max(r["size"] for r in rows.values())
    assert max(held.values()) - min(held[s] for s in range(40)) <= 2 * largest + 2

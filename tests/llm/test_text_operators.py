"""Operators on single texts against plain Python versions, on small rows that the tests make up."""

import hashlib
import math
import os
import random
import re
import time
from collections import Counter
from itertools import product

import pytest
import tiktoken
from pyspark.sql import functions as F

from arrears.llm import (byte_bpe, decontamination, language_model, licenses, page_text, personal_data, quality_classifier,
                         quality_rules, toxicity)

LOWER = {k: k + 32 for k in range(65, 91)}
TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")


def table(spark, texts):
    """Texts with ids, and columns whose names clash with those of the operators."""
    return spark.createDataFrame([(k, text, "x", 1) for k, text in enumerate(texts)],
                                 "doc_id long, text string, hits string, form int").coalesce(2)


# Byte-level BPE

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@needs_tokenizers
def test_bpe_equals_tiktoken_and_decodes(spark):
    path = os.path.join(TOKENIZERS, byte_bpe.RANKS)
    reference = tiktoken.Encoding("reference", pat_str=SPLIT, mergeable_ranks=byte_bpe.load_ranks(path), special_tokens={})
    draw = random.Random(3)
    signs = ["'", "s", "re", "ll", "V", "é", "7", "²", ".", " ", "  ", "\n", "\t", "　", "\x1c", "\x85", "😀", "́", "中"]
    texts = ["".join(draw.choices(signs, k=draw.randrange(25))) for _ in range(3000)] + [None, "", "a" * 20000, " " * 3000]
    rows = byte_bpe.decode(byte_bpe.encode(table(spark, texts), path), path).select("doc_id", "token_ids", "decoded").collect()
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.token_ids == reference.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()
    assert len(rows) == len(texts)


# Personal data

def test_base_spans_equal_patterns():
    patterns = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]

    def digits(text):
        return re.sub("[^0-9]", "", text)

    def luhn(number):
        return sum(int(d) if k % 2 == 0 else (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(d)] for k, d in enumerate(number[::-1])) % 10 == 0

    valid = [lambda t: True, lambda t: all(int(x) <= 255 for x in t.split(".")),
             lambda t: 13 <= len(digits(t)) <= 19 and luhn(digits(t)), lambda t: 9 <= len(digits(t)) <= 15]
    anchors = personal_data.build_anchors()
    draw = random.Random(4)
    parts = ["@", ".", "a", "b.c", "-", " ", "+", "1", "25", "255", "1.2.3.4", "4111111111111111", "(", "é", "é@x.de", "000"]
    for _ in range(20000):
        text = "".join(draw.choices(parts, k=draw.randrange(14)))
        expected = [(k, *m.span()) for k, p in enumerate(patterns) for m in re.finditer(p, text) if valid[k](m[0])]
        assert [s for s in personal_data.find_spans(text, anchors) if s[0] < 4] == expected, text


def test_masking_keeps_the_rest(spark):
    # Made-up addresses and credentials.
    texts = ["Mail ann@example.org, or +1 (555) 010-9999!", "password=abcdef123456 IBAN GB82 WEST 1234 5698 7654 32", None, "", "né en 1999"]
    masked = personal_data.mask_personal_data(table(spark, texts))
    assert masked.columns == ["doc_id", "text", "hits", "form"]
    assert [r.text for r in masked.orderBy("doc_id").collect()] == [
        "Mail <email>, or <phone>!", "password=<secret> IBAN <account>", None, "", "né en 1999"]


def test_account_numbers_end_before_other_capitals_and_digits():
    # Example numbers of banking manuals, in made-up sentences.
    anchors = personal_data.build_anchors()
    for number in ("DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "NO93 8601 1117 947"):
        for rest in ("", ".", " BIC COBADEFFXXX", " 2024", " I paid", " A 1 B 2 C 3 D 4 E 5 F 6", " and more"):
            assert personal_data.find_spans(f"IBAN {number}{rest}", anchors)[-1] == (6, 5, 5 + len(number)), number + rest
    for cue in ("Konto ", "Iban: ", "IBAN No. ", "(", ""):
        assert personal_data.find_spans(f"{cue}DE89 3704 0044 0532 0130 00).", anchors)[-1] == (6, len(cue), len(cue) + 27)
    for wrong in ("DE89 3704 0044 0532 0130 01 BIC", "XDE89 3704 0044 0532 0130 00", "DE89 3704 0044 0532 0130 001", "ZZ89 3704 0044 0532 0130 00"):
        assert not [s for s in personal_data.find_spans(wrong, anchors) if s[0] == 6]


def test_words_after_a_cue_are_no_secrets():
    # Made-up sentences, credentials and addresses.
    anchors = personal_data.build_anchors()
    for text, kept in {"The secret: understanding others": None, "password: required field": None, "password: hunter2024": "hunter2024",
                       "token=aBcdEfghIj": "aBcdEfghIj", "(see http://example.org/~ann).": "http://example.org/~ann",
                       "http://example.org/~ann/a_(b), or": "http://example.org/~ann/a_(b)"}.items():
        assert [text[a:b] for _, a, b in personal_data.find_spans(text, anchors)] == ([kept] if kept else []), text


# Toxicity

def test_maximal_segments_equal_their_definition():
    def brute(scores):
        """The best segment, then the same on both sides of it."""
        sums = [(sum(scores[a:b]), -(b - a), a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
        if not sums or max(sums)[0] <= 0:
            return []
        best, _, a, b = max(sums)
        return [*brute(scores[:a]), (a, b, best), *((x + b, y + b, s) for x, y, s in brute(scores[b:]))]

    import numpy as np
    draw = random.Random(6)
    for _ in range(1500):
        scores = [draw.choice((-4.25, -2.0, -1.125, 1.5, 3.0625, 5.03125)) + draw.randrange(1000) / 2 ** 20 for _ in range(draw.randrange(12))]
        assert toxicity.maximal_segments(np.array(scores)) == [(a, b, pytest.approx(s)) for a, b, s in brute(scores)]


def test_scripts_without_spaces_are_read_in_pairs():
    found = [token.decode() for token in toxicity.tokens("Ok, 今日は、良い!x猫y ไทย été".encode())]
    assert found == ["ok", "今日", "日は", "良い", "x", "猫", "y", "ไท", "ทย", "été"]
    draw = random.Random(4)
    for _ in range(300):  # other characters are never cut
        text = "".join(draw.choices("aé ß,中の。ก한😀𠀀", k=12))
        rest = re.sub("[中の。ก𠀀,]", " ", text).split()
        spaced = [t for token in toxicity.tokens(text.encode()) if not re.search("[中のก𠀀]", t := token.decode())]
        assert spaced == rest


def test_toxicity_finds_unseen_texts_and_passages(spark):
    draw = random.Random(7)
    plain = [f"word{k}" for k in range(300)]
    rows = []
    for k in range(900):
        words = draw.choices(plain, k=60)
        if k % 3 == 0:  # "slur" stands for an insult, with endings that differ
            for at in draw.sample(range(60), 4):
                words[at] = f"slur{draw.randrange(200)}"
        rows.append((k, " ".join(words), int(k % 3 == 0)))
    labelled = spark.createDataFrame(rows[:600], "doc_id long, text string, label int")
    tests = rows[600:] + [(9000, None, 0), (9001, "", 0)]
    scored = toxicity.score_toxicity(spark.createDataFrame(tests, "doc_id long, text string, toxicity int"), labelled).collect()
    assert {r.doc_id for r in scored if r.toxicity >= 0.3} == {k for k, _, label in tests if label}
    assert all(r.toxic_passages for r in scored if r.toxicity >= 0.3)


# Quality classifier

def test_compression_tells_good_from_bad(spark):
    draw = random.Random(8)
    good, bad = (["".join(draw.choices(letters, k=8)) for _ in range(200)] for letters in ("abcdefghijklm", "nopqrstuvwxyz"))
    rows = [(k, " ".join(draw.choices(good if k % 2 else bad, k=80)), k % 2) for k in range(600)]
    labelled = spark.createDataFrame(rows[:400], "doc_id long, text string, label int")
    tests = rows[400:] + [(9000, None, 0), (9001, "", 0)]
    scored = quality_classifier.score_quality(spark.createDataFrame(tests, "doc_id long, text string, quality int"), labelled)
    found = {r.doc_id: r.quality for r in scored.collect()}
    assert all((found[k] >= 0.5) == bool(label) for k, _, label in rows[400:])
    assert 0 <= found[9000] <= 1 and found[9000] == found[9001]


def test_dictionaries_hold_whole_texts(spark, monkeypatch):
    monkeypatch.setattr(quality_classifier, "DICTIONARY_BYTES", 700)
    texts = ["é" * 300, "short", "x" * 500, "y" * 500]
    labelled = table(spark, texts).withColumn("label", F.lit(1))
    assert quality_classifier.dictionary_texts(labelled, 1, F.col("doc_id")) == [text.encode() for text in texts[:3]]
    assert quality_classifier.dictionary_texts(labelled, 0, F.col("doc_id")) == []


# Language model

@needs_tokenizers
def test_language_model_counts_and_lattice(spark):
    texts = ["The cat sat on the mat", "the dog\tsat", None, "", "unheard-of wörds", "the cat sat on the mat"]
    df = table(spark, texts).withColumn("learned", F.col("doc_id") != 4)
    rows = {r.doc_id: r for r in language_model.score_texts(df, "learned", os.path.join(TOKENIZERS, language_model.VOCABULARY)).collect()}

    def tokens(text):
        return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER)) + [None]

    counts = Counter(t for k, text in enumerate(texts) if k != 4 for t in tokens(text))
    total = sum(counts.values())
    for k, text in enumerate(texts):
        expected = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens(text))
        assert rows[k].base_score == pytest.approx(expected)
        assert (rows[k].n_tokens, rows[k].n_known, rows[k].train_tokens) == (
            len(tokens(text)), sum(counts[t] > 0 for t in tokens(text)), total)
        assert rows[k].score < 0
    assert rows[0].score == rows[5].score


def test_lattice_sums_all_segmentations():
    scores = {piece: math.log(p) for piece, p in (("▁a", 0.1), ("▁ab", 0.05), ("b", 0.2), ("a", 0.07), ("ab", 0.03), ("▁", 0.04))}
    marked, total = "▁abab", 0.0
    for cuts in product((0, 1), repeat=len(marked) - 1):
        pieces = re.findall("[^|]+", "".join(c + "|" * cut for c, cut in zip(marked, (*cuts, 0))))
        if all(piece in scores for piece in pieces):
            total += math.exp(sum(scores[piece] for piece in pieces))
    assert language_model.word_log_probability("abab", scores, -20.0) == pytest.approx(math.log(total))


# Benchmark decontamination

def test_contamination_equals_every_window(spark):
    draw = random.Random(9)
    words = ["a", "B", "ç", "dd", "E1", "f"]
    items = [" ".join(draw.choices(words, k=n)) for n in (16, 14, 13, 3, 1)] + ["", None, "..."]
    texts = [" ".join(draw.choices(words, k=draw.randrange(40))) for _ in range(60)]
    texts += [f"x {draw.choice(items[:4]).upper()}, {t}" for t in texts] + [None, "", items[0], items[0]]
    # A sigma in lower case depends on what follows it.
    items += ["ΟΔΟΣ Α"]
    texts += ["ΟΔΟΣ.Α", "ΟΔΟΣ Α", "οδοσ α"]
    find = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall
    windows = {}
    for k, item in enumerate(items):
        own = find((item or "").translate(LOWER))
        for at in range(max(1, len(own) - 12) if own else 0):
            windows.setdefault(tuple(own[at:at + 13]), set()).add(str(k))
    found = decontamination.find_contamination(
        table(spark, texts), spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert found.columns[:4] == ["doc_id", "text", "hits", "form"]
    for row in found.collect():
        own = find((texts[row.doc_id] or "").translate(LOWER))
        hit, ids = set(), set()
        for window, names in windows.items():
            for at in range(len(own) - len(window) + 1):
                if tuple(own[at:at + len(window)]) == window:
                    hit.update(range(at, at + len(window)))
                    ids |= names
        assert (row.n_words, row.n_hit, row["items"]) == (len(own), len(hit), sorted(ids)), texts[row.doc_id]
        assert row.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(own))


# Quality rules

def test_measures_equal_plain_counts(spark):
    draw = random.Random(10)
    texts = ["".join(draw.choices(["a", "b", "c ", " ", "\n", "# ", "é ", " ", "a b c a b\n"], k=draw.randrange(60))) for _ in range(400)]
    texts += [None, "", " \n ", "x " * 12]
    for row in quality_rules.measure(table(spark, texts)).collect():
        text = texts[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        grams = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        covered = {k + i for k, gram in enumerate(grams) if grams.count(gram) > 1 for i in range(5)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)), repr(text)


def test_binomial_bound_is_exact(spark):
    cases = [(0, 50), (3, 400), (7, 1000), (20, 1000), (500, 60000)]
    got = spark.createDataFrame(cases, "k long, n long").select("k", "n", quality_rules.at_most_probability("k", "n", 0.01).alias("p")).collect()
    for k, n, p in got:
        exact = sum(math.exp(math.lgamma(n + 1) - math.lgamma(j + 1) - math.lgamma(n - j + 1) + j * math.log(0.01) + (n - j) * math.log(0.99))
                    for j in range(k + 1))
        assert p == (1.0 if k > n * 0.01 else pytest.approx(exact, rel=1e-6))


def test_rules_without_labels_reject_only_by_the_base(spark):
    measured = quality_rules.measure(table(spark, ["# " * 40, "one two three four five six seven eight nine ten ###", None]))
    rows = quality_rules.apply_rules(measured, spark.createDataFrame([], "doc_id long, quality int")).orderBy("doc_id").collect()
    assert [r.kept for r in rows] == [False, True, False]


# Page text

def test_page_text_of_articles_and_by_differencing(spark):
    menu = "<p>Home</p><p>About us</p>"
    pages = [
        ("http://h/a/1", "<nav>Menu</nav><article><h1>Title &amp; more</h1><p>One<br>two <b>three</p><script>'</p>'</script></article><footer>F</footer>"),
        ("http://plain/a/1", f"{menu}<div>First  text</div><p>All rights</p>"),
        ("http://plain/a/2", f"{menu}<div>Second text</div><p>All rights</p>"),
        ("http://plain/a/2", f"{menu}<div>Third text<div class='comments'><p>me too</p></div></div><p>All rights"),
        (None, None), ("http://h/b", ""), ("no address", "<!-- cut off"),
    ]
    found = page_text.extract_text(spark.createDataFrame(pages, "url string, html string").withColumn("page", F.lit(1)))
    assert found.columns == ["url", "html", "page", "text"]
    assert sorted(r.text for r in found.collect()) == sorted(
        ["Title & more\nOne two three", "First text", "Second text", "Third text", "", "", ""])


def test_pages_are_compared_with_different_pages_of_the_host(spark):
    def page(text):
        return f"<p>Home</p><p>About us</p>{text}<p>All rights</p>"

    pages = [
        ("http://copies/a", page("<div>First</div>")), ("http://copies/a?again", page("<div>First</div>")),
        ("http://copies/b", page("<div>First</div>")), ("http://copies/c", page("<div>Second</div>")),
        ("http://alone/a", page("<div>Third</div>")), ("http://alone/b", page("<div>Third</div>")),
        ("http://mixed/a", page("<article>Fourth</article>")), ("http://mixed/b", page("<div>Fifth</div>")),
        ("http://mixed/c", "<article>Sixth</article>"), ("http://mixed/d", page("")),
    ]
    found = page_text.extract_text(spark.createDataFrame(pages, "url string, html string"))
    whole = "Home\nAbout us\nThird\nAll rights"
    assert {r.url: r.text for r in found.collect()} == dict(zip(
        (url for url, _ in pages), ["First", "First", "First", "Second", whole, whole, "Fourth", "Fifth", "Sixth", ""]))


def test_differencing_decides_parts_of_articles_that_may_be_furniture(spark):
    def page(text, topics):
        return (f"<nav>Menu</nav><article><h1>Same title</h1><p>{text}</p><div class='related-topics'><p>{topics}</p></div></article>"
                f"<footer>{text}</footer>")

    pages = [("http://h/a", page("One", "Ships")), ("http://h/b", page("Two", "Ships")), ("http://other/a", page("One", "Ships")),
             ("http://other/b", page("Two", "Trains"))]
    found = page_text.extract_text(spark.createDataFrame(pages, "url string, html string"))
    assert {r.url: r.text for r in found.collect()} == {
        "http://h/a": "Same title\nOne", "http://h/b": "Same title\nTwo",
        "http://other/a": "Same title\nOne\nShips", "http://other/b": "Same title\nTwo\nTrains"}


def test_skipped_elements_end_where_html_closes_them():
    pages = {
        '<article><p class="ad">Buy<p>One</p><p>Two</p></article>': ["One", "Two"],
        '<article><p class="ad">Buy<hr>One<div>Two</div></article>': ["One", "Two"],
        '<article><ul><li class="ad">Buy<ul><li>now</ul><li>One</ul>Two</article>': ["One", "Two"],
        '<article><dl><dt class="ad">Buy<dd>One</dl></article>': ["One"],
        '<table><tr><td class="ad">Buy<table><tr><td>now</table><td>One<tr><td>Two</table>': ["One", "Two"],
        '<div><div class="ad"><p>Buy</div><p>One</div>': ["One"],
        '<article><section><p class="ad">Buy</section>One</article>': ["One"],
        '<article><span class="ad">Buy <span>now</span> or <b>never</b></span>One</article>': ["One"],
        '<article><b><p class="ad">Buy</b> now</p>One</article>': ["One"],
        '<div><article>One</div><p>Two</p></article>Three': ["One", "Two"],
        '<nav><article>Menu</article></nav><p>One': ["One"],
    }
    assert {page: page_text.page_lines(page)[0] for page in pages} == pages


def test_wrapping_forms_and_listings_keep_their_text():
    pages = {
        '<body><form id="page"><nav>Menu</nav><article><p>One</p></article><footer>F</footer></form></body>': ["One"],
        '<header>H</header><form><div><main><p>One</main></div></form>': ["One"],
        '<body><form><div>One</div><input></form>': ["One"],
        '<p>One</p><form><label>Mail</label></form>': ["One"],
        '<article><form>Mail</form><pre>x = 1 <span class="token comment"># one</span></pre></article>': ["x = 1 # one"],
        '<article><p>One <span class="comment">me too</span></p></article>': ["One"],
    }
    assert {page: page_text.page_lines(page)[0] for page in pages} == pages


def test_deep_and_repetitive_pages_take_linear_time():
    started = time.perf_counter()
    assert page_text.page_lines("<div>" * 50_000 + "One")[0] == ["One"]
    assert page_text.page_lines("<nav><p>" + "<div></p></b>" * 50_000 + "</nav>One")[0] == ["One"]
    assert len(page_text.common_lines([1] * 3000, [1] * 2000)) == 2000
    assert time.perf_counter() - started < 10


def test_topics_of_an_article_are_no_furniture():
    kept = ['h2 id="search-results"', 'h2 id="search"', 'section id="related-work"', 'div id="social-effects"', 'div class="cookie-recipe"',
            'div class="section" id="navigation"', 'p data-id="ad"']
    gone = ['div class="ad"', 'div class="wide share-buttons"', 'section class="related-posts"', 'div id="comments"', 'div role="navigation"']
    for element in kept + gone:
        tag = element.split()[0]
        page = f"<article><p>One</p><{element}>Two</{tag}></article>"
        assert page_text.page_lines(page)[0] == ["One", "Two"][:1 + (element in kept)], element
    assert page_text.page_lines('<div class="site-nav">Menu</div><h2 id="search">One</h2>')[0] == ["One"]


def test_common_lines_are_a_longest_common_subsequence():
    def length(a, b):
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        return best[-1][-1]

    draw = random.Random(11)
    for _ in range(500):
        a, b = (draw.choices(range(5), k=draw.randrange(12)) for _ in range(2))
        shared = page_text.common_lines(a, b)
        rest = iter(b)
        assert len(shared) == length(a, b) and all(a[k] in rest for k in shared)


# Licences

def test_notices_and_inheritance(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/b/c/x.py", "print()"), ("a/b/y.py", "# Licensed under the Apache License, Version 2.0."),
             ("z/w.py", None), ("COPYING", "GNU General Public License, version 3"), (None, "text"), ("a2/q.py", "a license to print money, they said of it")]
    found = licenses.find_licenses(spark.createDataFrame(files, "path string, text string").withColumn("license", F.lit(0)))
    assert {r.path: (r.license, r.licensed_by) for r in found.collect()} == {
        "a/LICENSE": ("MIT", "notice"), "a/b/c/x.py": ("MIT", "a"), "a/b/y.py": ("Apache-2.0", "notice"),
        "z/w.py": ("GPL-3.0", ""), "COPYING": ("GPL-3.0", "notice"), None: (None, None), "a2/q.py": ("GPL-3.0", "")}


def test_whole_texts_headers_and_tags(spark):
    def text(name):
        return (licenses.TEXTS / f"{name}.txt").read_text(encoding="utf-8")

    def comment(lines):
        return "/*\n" + "".join(f" * {line}\n" for line in lines.split("\n")) + " */\nint main(void) { return 0; }\n"

    gpl = """This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation; either version 2 of the License, or
(at your option) any later version."""
    untitled = {name: text(name).split("\n", 2)[2].replace("<year>", "2020").replace("<owner>", "Ann Example")
                for name in ("MIT", "BSD-2-Clause", "BSD-3-Clause", "ISC")}
    prose = "\n".join(f"line {k} of a story about the sea" for k in range(40))
    files = {f"{path.stem}/COPYING": (path.read_text(encoding="utf-8"), path.stem) for path in licenses.TEXTS.glob("*.txt")}
    files |= {f"{name}/LICENSE": (body, name) for name, body in untitled.items()}
    files |= {f"{name}/x.c": (comment(body), name) for name, body in untitled.items()}
    files |= {f"{name}/x.py": (f'"""{body}"""\n\nimport os\n\n\n{prose}', name) for name, body in untitled.items()}
    files |= {f"tag/{name}.c": (f"// SPDX-License-Identifier: {name}\n{prose}", name) for name in licenses.NOTICES}
    files |= {"tag/later.c": ("/* SPDX-License-Identifier: LGPL-2.1-or-later */", "LGPL-2.1"), "gpl/x.c": (comment(gpl), "GPL-2.0"),
              "gpl/inside.txt": (f"{prose}\n{gpl}\n{prose}", "GPL-2.0"), "none/x.txt": (prose, None)}
    found = licenses.find_licenses(spark.createDataFrame([(p, t) for p, (t, _) in files.items()], "path string, text string"))
    assert {r.path: r.license for r in found.collect()} == {path: name for path, (_, name) in files.items()}


def test_every_operator_takes_an_empty_table(spark):
    empty = table(spark, ["x"]).limit(0)
    labelled = spark.createDataFrame([], "doc_id long, text string, label int")
    assert toxicity.score_toxicity(empty, labelled).count() == 0
    assert quality_classifier.score_quality(empty, labelled).count() == 0
    assert personal_data.find_personal_data(empty).count() == 0
    assert decontamination.find_contamination(empty, spark.createDataFrame([], "item_id long, text string")).count() == 0
    assert licenses.find_licenses(empty.withColumn("path", F.lit("a/b"))).count() == 0
    assert page_text.extract_text(spark.createDataFrame([], "url string, html string")).count() == 0
    if TOKENIZERS:
        assert language_model.score_texts(empty.withColumn("learned", F.lit(True)), "learned",
                                          os.path.join(TOKENIZERS, language_model.VOCABULARY)).count() == 0


def test_digest_of_spans(spark):
    spans = personal_data.find_personal_data(table(spark, ["a@b.cc 1.2.3.4"])).select(
        F.sha2(personal_data._listed(F.col("personal_spans")).cast("binary"), 256)).first()[0]
    assert spans == hashlib.sha256(b"email:0:6,ip:7:14").hexdigest()

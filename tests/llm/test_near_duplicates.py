import random
from itertools import combinations

from arrears.llm import near_duplicates as nd
from arrears.llm.components import connected_components

SCHEMA = "doc_id long, text string, form string"


def grams(text):
    words = (text or "").lower().split()
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def brute_classes(rows):
    """Smallest id of each row's class, and its number of linked rows."""
    sets = [grams(text) for _, text in rows]
    parent = list(range(len(rows)))

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k

    links = [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            links[a] += 1
            links[b] += 1
            parent[root(a)] = root(b)
    least = {}
    for k, (doc_id, _) in enumerate(rows):
        least[root(k)] = min(least.get(root(k), doc_id), doc_id)
    return sorted((doc_id, least[root(k)], links[k]) for k, (doc_id, _) in enumerate(rows))


def made_up_corpus():
    """Groups of edited copies around random texts, with exact copies and short texts."""
    draw = random.Random(5)
    words = [f"w{k}" for k in range(3000)]
    rows = []
    for size in (1, 1, 2, 3, 40):
        base = draw.choices(words, k=120)
        for copy in range(size):
            text = list(base)
            if copy % 3:
                text[draw.randrange(len(text))] = draw.choice(words)
            rows.append(" ".join(text))
    rows += ["two words", "Two  WORDS", "other words", "", None, " \n", "", "two words"]
    return list(enumerate(rows))


def test_classes_and_links_equal_all_pairs(spark, monkeypatch):
    rows = made_up_corpus()
    monkeypatch.setattr(nd, "BLOCK_MEMBERS", 8)  # the large group is compared in several blocks
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], SCHEMA)
    found = nd.near_duplicates(df, recall=0.999999)
    assert sorted(tuple(r) for r in found.collect()) == brute_classes(rows)


def test_one_document_of_each_class_stays(spark):
    rows = made_up_corpus()
    df = spark.createDataFrame([(i, t, "x") for i, t in rows] + [(0, rows[0][1], "x")], SCHEMA)
    kept = nd.drop_near_duplicates(df, recall=0.999999)
    assert kept.columns == df.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(
        i for i, first, _ in brute_classes(rows) if i == first)


def test_null_ids_repeated_rows_and_empty_table(spark):
    text = "the same six words once more"
    df = spark.createDataFrame([(None, text, None), (3, text, None), (3, text, None), (None, None, None)], SCHEMA)
    found = sorted((tuple(r) for r in nd.near_duplicates(df).collect()), key=str)
    assert found == sorted([(None, 3, 2), (3, 3, 2), (3, 3, 2), (None, None, 0)], key=str)
    assert nd.near_duplicates(df.limit(0)).count() == 0


def test_bands_reach_the_recall():
    bands, rows = nd.choose_bands(0.8, 0.999)
    assert bands * rows <= nd.MAX_HASHES
    assert 1 - (1 - 0.8 ** rows) ** bands >= 0.999


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(30)] + [(100, k) for k in range(101, 160)] + [(7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r.node: r.component for r in found.collect()} == {
        **{k: 0 for k in range(31)}, **{k: 100 for k in range(100, 160)}}

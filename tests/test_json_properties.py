"""Random JSON objects: positional decoding and encoding against Python's json module."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from arrears.functions.encode import json_string
from arrears.functions.json import json_values
from brute import py_text, py_values

keys = st.sampled_from(["a", "b", "c", "Customer_id", "x y", "é"])
scalars = st.one_of(
    st.none(), st.booleans(), st.integers(min_value=-10 ** 12, max_value=10 ** 12),
    st.floats(allow_nan=False, allow_infinity=False, width=32),
    st.text(alphabet=st.characters(blacklist_categories=["Cs"]), max_size=12))
values = st.one_of(scalars, st.lists(scalars, max_size=3),
                   st.dictionaries(st.sampled_from(["k", "l"]), scalars, max_size=2))
members = st.lists(st.tuples(keys, values), max_size=8)


def render(pairs):
    """Object text with keys in order, repeats kept (a dict cannot hold them)."""
    return "{" + ", ".join(f"{json.dumps(k)}: {json.dumps(v)}" for k, v in pairs) + "}"


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(members, min_size=1, max_size=10))
def test_positional_values_match_python(spark, objects):
    texts = [render(pairs) for pairs in objects]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, data string")
    got = {r.i: r.v for r in df.select("i", json_values(F.col("data")).alias("v")).collect()}
    for i, text in enumerate(texts):
        want = py_values(text)
        assert len(got[i]) == len(want), text
        for g, w in zip(got[i], want):
            if isinstance(w, bool) or w is None or isinstance(w, str):
                assert g == py_text(w), text
            elif isinstance(w, int):
                assert int(g) == w, text
            elif isinstance(w, float):
                assert float(g) == w, text
            else:
                assert json.loads(g) == w, text


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.text(max_size=20)), min_size=1, max_size=20))
def test_json_string_matches_python_encoder(spark, strings):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(strings)], "i int, s string")
    got = {r.i: r.j for r in df.select("i", json_string(F.col("s")).alias("j")).collect()}
    assert [got[i] for i in range(len(strings))] == \
        ["null" if s is None else json.dumps(s) for s in strings]


endings = st.lists(st.sampled_from(["]", "}", ",", "{", "[", "null", '"', "1", ":", " ", "{}", '"a"', "\n", "x"]), max_size=7).map("".join)


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(members, endings), min_size=1, max_size=40))
def test_only_one_object_is_a_message(spark, cases):
    texts = [render(pairs) + ending for pairs, ending in cases]
    texts += [t for pairs, _ in cases[:1] for t in (f"{render(pairs)}, null] junk", f'{render(pairs)}, {{"a":null}}] junk')]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, data string")
    got = {r.i: r.v for r in df.select("i", json_values(F.col("data")).isNotNull().alias("v")).collect()}
    assert got == {i: py_values(text) is not None for i, text in enumerate(texts)}, texts

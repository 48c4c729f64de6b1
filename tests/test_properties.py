"""Property tests: core operators against brute-force Python on random rows with
ties, nulls, repeated keys and one group holding most rows."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from viewpulse.operators.latest import latest_per_key, upsert
from viewpulse.operators.ranking import rank_in_groups, top_k_per_group

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

# groups are skewed: "hot" is drawn far more often than the others
group = st.sampled_from(["hot"] * 6 + ["a", "b", None])
value = st.one_of(st.none(), st.integers(min_value=0, max_value=5))
row = st.tuples(group, value, st.sampled_from(["x", "y", "z", "w"]))


def _sorted(rows):
    return sorted(rows, key=lambda t: tuple((x is None, x if x is not None else 0) for x in t))


def _null_last_desc(v):
    return (v is None, -(v or 0))


def _brute_rank(rows):
    out = []
    for g in {r[0] for r in rows}:
        grp = sorted([r for r in rows if r[0] == g], key=lambda r: (_null_last_desc(r[1]), r[2]))
        out += [(g, i + 1, r[1], r[2]) for i, r in enumerate(grp)]
    return out


@SETTINGS
@given(st.lists(row, min_size=1, max_size=60), st.integers(min_value=1, max_value=4))
def test_top_k_matches_brute_force(spark, rows, k):
    df = spark.createDataFrame(rows, "g string, v int, id string").repartition(3)
    order = [F.col("v").desc_nulls_last(), F.col("id").asc()]
    got = _sorted((r.g or "", r.v, r.id) for r in top_k_per_group(df, ["g"], order, k).collect())
    want = _sorted((g or "", v, i) for g, rank, v, i in _brute_rank(rows) if rank <= k)
    assert got == want


@SETTINGS
@given(st.lists(row, min_size=1, max_size=60))
def test_rank_in_groups_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "g string, v int, id string").repartition(4)
    ranked = rank_in_groups(df, ["g"], [F.col("v").desc_nulls_last(), F.col("id").asc()], "rank")
    got = _sorted((r.g or "", r.rank, r.v, r.id) for r in ranked.collect())
    assert got == _sorted((g or "", rank, v, i) for g, rank, v, i in _brute_rank(rows))


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["k1"] * 5 + ["k2", "k3"]), value, st.integers(0, 3), st.text(max_size=3)),
                min_size=1, max_size=50))
def test_latest_per_key_picks_the_greatest_order(spark, rows):
    df = spark.createDataFrame(rows, "k string, a int, b int, payload string").repartition(3)
    got = {r.k: (r.a, r.b, r.payload) for r in latest_per_key(df, ["k"], ["a", "b", "payload"], ["a", "b", "payload"]).collect()}
    want = {}
    for k, a, b, p in rows:
        key = (a is not None, a or 0, b, p)
        if k not in want or key > want[k][0]:
            want[k] = (key, (a, b, p))
    assert got == {k: v for k, (_, v) in want.items()}


@SETTINGS
@given(st.dictionaries(st.sampled_from("abcdef"), st.integers(0, 9), max_size=6),
       st.dictionaries(st.sampled_from("abcdef"), st.integers(0, 9), max_size=6))
def test_upsert_replaces_and_adds(spark, base, updates):
    b = spark.createDataFrame(list(base.items()) or [("zz", 0)], "k string, v int")
    u = spark.createDataFrame(list(updates.items()) or [("zz", 1)], "k string, v int")
    got = {r.k: r.v for r in upsert(b, u, ["k"]).collect()}
    want = dict(base or {"zz": 0})
    want.update(updates or {"zz": 1})
    assert got == want


tag = st.text(alphabet=st.sampled_from(list("ab ,C")), max_size=5)


# made-up JSON-like text: valid objects, arrays and scalars glued to stray tokens
_json_piece = st.sampled_from(['{"a":1}', '{"videoId":"x","t":["}{"]}', "[1]", '"s"', "1", "true", "null",
                               "{", "}", "[", "]", ",", " ", '"', ":", '{"a":', "x", "\\n"])


@SETTINGS
@given(st.lists(st.lists(_json_piece, min_size=1, max_size=4).map("".join), min_size=1, max_size=25))
def test_json_object_matches_strict_parser(spark, texts):
    import json

    from viewpulse.functions.columns import json_object

    def strict(t):
        try:
            return isinstance(json.loads(t), dict)
        except ValueError:
            return False

    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.ok for r in df.select(json_object(F.col("t")).isNotNull().alias("ok")).collect()]
    assert got == [strict(t) for t in texts]

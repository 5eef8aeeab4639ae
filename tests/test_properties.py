"""Properties of the range split and of keyed merges, checked with Hypothesis."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from lakeload.operators import merge
from lakeload.sources.relational import key_range_predicates


@settings(max_examples=20, deadline=None)
@given(ids=st.lists(st.one_of(st.none(), st.integers(-1000, 1000)), max_size=40),
       lower=st.integers(-500, 500), width=st.integers(-50, 800), n=st.integers(1, 12))
def test_ranges_hold_every_row_once(spark, ids, lower, width, n):
    from pyspark.sql import functions as F
    preds = key_range_predicates("id", lower, lower + width, n)
    df = spark.createDataFrame([(i, v) for i, v in enumerate(ids)], "row int, id int")
    hits = sum(F.when(F.expr(p), 1).otherwise(0) for p in preds)
    counts = [r[0] for r in df.select(hits.alias("h")).collect()]
    assert all(c == 1 for c in counts)


keys = st.lists(st.tuples(st.integers(0, 8), st.text("abc", max_size=2)), max_size=12,
                unique_by=lambda r: r[0])


@settings(max_examples=15, deadline=None)
@given(target=keys, changes=keys)
def test_merging_twice_equals_once(spark, target, changes):
    schema = "id int, v string"
    t = spark.createDataFrame(target, schema)
    c = spark.createDataFrame(changes, schema)
    once = merge.upsert(t, c, "id")
    twice = merge.upsert(once, c, "id")
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    expected = dict(target)
    expected.update(dict(changes))
    assert sorted(map(tuple, once.collect())) == sorted(expected.items())


@settings(max_examples=10, deadline=None)
@given(rows=st.lists(st.tuples(st.integers(0, 30), st.integers(0, 100)), max_size=25,
                     unique_by=lambda r: r[0]),
       cut=st.integers(0, 100))
def test_full_load_plus_increment_equals_fresh_load(spark, rows, cut):
    from lakeload.operators import cursor
    base = dt.datetime(2024, 1, 1)
    data = [(k, base + dt.timedelta(hours=h)) for k, h in rows]
    schema = "id int, updated_at timestamp"
    full = spark.createDataFrame(data, schema)
    earlier = full.where(full.updated_at < base + dt.timedelta(hours=cut))
    mark = cursor.high_water_mark(earlier, "updated_at")
    changed = cursor.changed_since(full, "updated_at", mark, inclusive=True)
    merged = merge.upsert(earlier, changed, "id")
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, full.collect()))

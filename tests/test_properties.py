"""Property checks: merges against a plain Python model, untouched partitions keep their files."""

from __future__ import annotations

import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pitwall.operators import merge
from pitwall.operators.tables import upsert_table

keys = st.one_of(st.none(), st.integers(min_value=0, max_value=6))
rows = st.lists(st.tuples(keys, st.integers(min_value=0, max_value=3)), max_size=12)


def model_upsert(target, source):
    matched = {k for k, _ in source if k is not None}
    return sorted([r for r in target if r[0] is None or r[0] not in matched] + list(source), key=repr)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(target=rows, source=rows)
def test_upsert_and_insert_only_match_a_python_model(spark, target, source):
    # Source keys are made unique, as a validated delivery is.
    seen, unique = set(), []
    for k, v in source:
        if k is None or k not in seen:
            unique.append((k, v))
            if k is not None:
                seen.add(k)
    t = spark.createDataFrame(target, "k INT, v INT")
    s = spark.createDataFrame(unique, "k INT, v INT")
    assert sorted(map(tuple, merge.upsert(t, s, ["k"]).collect()), key=repr) == model_upsert(target, unique)
    stored = {k for k, _ in target if k is not None}
    expected = sorted(list(target) + [r for r in unique if r[0] is None or r[0] not in stored], key=repr)
    assert sorted(map(tuple, merge.merge_insert_only(t, s, ["k"]).collect()), key=repr) == expected


def _files(root):
    out = {}
    for part in sorted(os.listdir(root)):
        if part.startswith("p="):
            out[part] = sorted(f for f in os.listdir(os.path.join(root, part)) if f.endswith(".parquet"))
    return out


def test_upsert_rewrites_only_touched_partitions(spark, scratch):
    name = "default.upsert_files_" + scratch.rsplit("-", 1)[-1]
    first = spark.createDataFrame([(i, i % 4, "a") for i in range(40)], "k INT, p INT, v STRING")
    upsert_table(first, name, ["k"], "p")
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").filter("col_name = 'Location'").first().data_type
    root = location.replace("file:", "")
    before = _files(root)
    upsert_table(spark.createDataFrame([(1, 1, "b"), (100, 1, "c")], "k INT, p INT, v STRING"), name, ["k"], "p")
    after = _files(root)
    assert after["p=0"] == before["p=0"] and after["p=2"] == before["p=2"] and after["p=3"] == before["p=3"]
    assert after["p=1"] != before["p=1"]
    got = {(r.k, r.v) for r in spark.table(name).filter("p = 1").collect()}
    assert (1, "b") in got and (100, "c") in got and len(got) == 11

"""Nearly equal names, the catalogue cube and version drift, against brute force and reference SQL."""

from __future__ import annotations

import random

import pytest
from conftest import assert_same_rows, duckdb_for

from reelframe.operators import cube, drift, name_matches
from reelframe.plans import queries

RAW = "id long, release_date string, cast_raw array<struct<id: long, name: string, gender: int>>, crew_raw array<struct<id: long, name: string, department: string, job: string>>"


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_close_names_equal_brute_force(spark):
    r = random.Random(5)
    names = {"", "a", "é", "ab", "日本"}
    for size in [*range(1, 8), 28, 29, 30, 31, 32, 33, 34, 50, 90]:
        for _ in range(4):
            name = "".join(r.choice("abé ") for _ in range(size))
            names.add(name)
            for _ in range(3):  # up to three changes, so some pairs are too far apart
                at = r.randrange(len(name) + 1)
                name = name[:at] + r.choice(["", "x", "é"]) + name[at + r.randrange(2) :]
                names.add(name)
    found = {(x.name_a, x.name_b): x.distance for x in name_matches.close_names(spark.createDataFrame([(n,) for n in names], "name string")).collect()}
    order = sorted(names, key=str.encode)
    assert found == {(a, b): d for i, a in enumerate(order) for b in order[i + 1 :] if abs(len(a) - len(b)) <= 2 and (d := edits(a, b)) <= 2}


def test_name_keys_are_not_broadcast(spark):
    close = name_matches.close_names(spark.createDataFrame([("ana lima",), ("ana lina",)], "name string"))
    assert "Broadcast" not in close._jdf.queryExecution().executedPlan().toString()


def test_merge_candidates_on_odd_credits(spark):
    cast = lambda *people: [(i, n, None) for i, n in people]
    films = [
        (1, None, cast((1, "Ana  Lima"), (2, "ana lima "), (3, "Zoé K"), (None, "ana lima")), [(5, " ", "x", "y")]),
        (1, None, cast((1, "Ana  Lima"), (2, "ana lima ")), None),
        (2, None, cast((1, "Ana  Lima"), (4, "Zoé Kk"), (6, None)), [(2, "ana lima ", "x", "y")]),
        (None, None, cast((7, "ana lima")), None),
    ]
    found = name_matches.person_merge_candidates(spark.createDataFrame(films, RAW)).collect()
    assert {tuple(x) for x in found} == {(1, 2, "ana lima", "ana lima", 0, 2), (3, 4, "zoé k", "zoé kk", 1, 0)}
    assert not name_matches.person_merge_candidates(spark.createDataFrame([], RAW)).collect()


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_cube_equals_reference(spark, data_root, tables):
    got = queries.catalogue_cube(spark, f"{data_root}/{tables}").toPandas()
    want = duckdb_for(f"{data_root}/{tables}").execute(cube.CATALOGUE_CUBE_SQL).df()
    keys = ["genre", "country", "decade"]
    assert_same_rows(got, want, keys, cols=[*keys, "films", "total_revenue_musd"])
    both = got.merge(want, on=keys)
    assert ((both.people_x - both.people_y).abs() <= 0.05 * both.people_y).all()


def test_drift_equals_reference(spark, sf001, duck):
    got = queries.version_drift(spark, sf001).toPandas()
    want = duck(sf001).execute(drift.VERSION_DRIFT_SQL).df()
    keys = ["version", "column"]
    assert_same_rows(got, want, keys, cols=[c for c in want.columns if c != "distance"])
    both = got.merge(want, on=keys)
    assert (both.distance_x.isna() == both.distance_y.isna()).all() and ((both.distance_x - both.distance_y).abs().fillna(0) <= 0.01).all()

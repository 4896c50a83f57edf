"""Recommendations, overview search, co-star chains and versions in force, against reference SQL and plain searches."""

from __future__ import annotations

import random
from collections import defaultdict, deque

import pytest

from reelframe.operators import as_of, paths, text_search
from reelframe.plans import queries

CATALOGUE = 'id long, title string, genres string, "cast" string, director string, production_companies string, belongs_to_collection string'.replace('"', "`")
CASTS = "id long, cast_raw array<struct<id: long, name: string>>"


def best_lists(rows):
    """Highest similarities first, for every film."""
    lists = defaultdict(list)
    for film, _, similarity in rows:
        lists[film].append(similarity)
    return {film: sorted(found, reverse=True)[:5] for film, found in lists.items()}


def test_overview_search(spark, sf001, duck):
    found = queries.overview_search(spark, sf001).collect()
    want = duck(sf001).execute(text_search.OVERVIEW_SEARCH_SQL).fetchall()
    assert [(r.id, r.title) for r in found] == [w[:2] for w in want] and [r.score for r in found] == pytest.approx([w[2] for w in want])


def test_search_ignores_case_and_composition(spark, tmp_path):
    overviews = ["Café NOIR, café!", "café", "cafe", None, "", "...", "x1 " * 2000 + "noir"]
    text_search.write_word_index(spark.createDataFrame([(i, None, o) for i, o in enumerate(overviews)], "id long, title string, overview string"), f"{tmp_path}/index")
    search = lambda words, n=10: [r.id for r in text_search.search_overviews(spark, f"{tmp_path}/index", words, n).collect()]
    assert sorted(search("CAFÉ")) == [0, 1] and search("cafe") == [2] and search("noir noir missing") == [0, 6] and len(search("noir café", 2)) == 2
    assert search("") == search("absent ?!") == []


def shortest(casts, start):
    distance, queue = {start: 0}, deque([start])
    while queue:
        at = queue.popleft()
        for cast in casts.values():
            if at in cast:
                for person in cast - distance.keys():
                    distance[person] = distance[at] + 1
                    queue.append(person)
    return distance


@pytest.mark.parametrize("seed", [1, 2])
def test_chains_are_shortest(spark, seed):
    r = random.Random(seed)
    rows = [(r.choice([*range(40), None]), [(r.choice([*range(60), None]), "n") for _ in range(r.randrange(4))]) for _ in range(60)]
    rows += [(100 + i, [(100 + i, "n"), (101 + i, "n")]) for i in range(9)] + [(200, None), (201, [None])]
    casts = defaultdict(set)
    for film, cast in rows:
        if film is not None:
            casts[film] |= {p[0] for p in cast or [] if p and p[0] is not None}
    asked = [(r.randrange(60), r.randrange(60)) for _ in range(40)] + [(100, 109), (109, 100), (100, 1), (104, 104), (999, 999), (999, 1), (None, 1), (100, 109)]
    found = {(f, t): rest for f, t, *rest in paths.costar_path(spark.createDataFrame(rows, CASTS), spark.createDataFrame(asked, "from_person long, to_person long")).collect()}
    assert found.keys() == set(asked)
    everyone = set().union(*casts.values())
    for (start, end), (distance, people, films) in found.items():
        want = shortest(casts, start).get(end) if start in everyone else None
        assert distance == want, (start, end)
        if want is not None:
            assert (people[0], people[-1]) == (start, end) and len(films) == distance == len(people) - 1
            assert all({a, b} <= casts[f] for a, b, f in zip(people, people[1:], films))


def test_versions_in_force(spark):
    at = lambda s: f"2027-01-01 00:00:{s:02d}"
    responses = spark.createDataFrame([(1, 7, at(0)), (2, 7, at(1)), (2, 7, at(1)), (3, 7, at(5)), (4, 8, at(9))], "response_id long, movie_id long, t string")
    versions = spark.createDataFrame([(12, 7, 1, at(1)), (11, 7, 1, at(1)), (20, 7, 2, at(6)), (9, 9, 1, at(0))], "record_id long, id long, version long, t string")
    cast = lambda df, name: df.withColumn(name, df.t.cast("timestamp")).drop("t")
    found = as_of.response_catalogue_version(cast(responses, "fetched_at"), cast(versions, "published_at")).collect()
    assert sorted((r.response_id, r.record_id, r.version) for r in found) == [(1, None, None), (2, 12, 1), (3, 12, 1), (4, None, None)]


def test_versions_in_force_equal_reference(spark, sf001, duck):
    order = ["response_id", "movie_id", "record_id", "version"]
    found = {tuple(r) for r in queries.response_catalogue_version(spark, sf001).select(*order).collect()}
    assert found == set(duck(sf001).sql(as_of.RESPONSE_CATALOGUE_VERSION_SQL).select(", ".join(order)).fetchall())

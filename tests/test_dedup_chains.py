"""Chains of kept records are followed to their ends, and finished ones cost nothing in later rounds.

The links are made up for the tests.
"""

import pytest

from rillet.operators.dedup import follow


def chains(spark, folder, links, firsts):
    jumps = spark.createDataFrame(list(links.items()), "id long, jump long")
    found = follow(jumps, spark.createDataFrame([(x,) for x in firsts], "id long"), str(folder))
    return {r.id for r in found.collect()}


def test_finished_chains_leave_the_rounds(spark, tmp_path):
    long = {i: i + 1 for i in range(40)}
    short = {1000 + 2 * i: 1001 + 2 * i for i in range(300)}
    unreached = {5000: 20, 5001: 5000}
    assert chains(spark, tmp_path, long | short | unreached, [0, 9999, *short]) == {*range(41), 9999, *range(1000, 1600)}
    rows = [spark.read.parquet(str(tmp_path / f"{name}-1")).count() for name in ("jumps", "going")]
    assert rows == [39 + 2, 2]


@pytest.mark.parametrize("links,found", [({}, {1}), ({1: 2, 2: 3, 3: 1}, {1, 2, 3}), ({1: 1}, {1}), ({1: 4, 4: 3, 3: 4}, {1, 3, 4})])
def test_no_links_and_links_that_lead_back(spark, tmp_path, links, found):
    assert chains(spark, tmp_path, links, [1]) == found


def test_chains_that_meet(spark, tmp_path):
    assert chains(spark, tmp_path, {1: 3, 2: 3, 3: 4, 4: 5, 5: 6}, [1, 2]) == {1, 2, 3, 4, 5, 6}

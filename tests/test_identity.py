"""Groups of connected identifiers against a plain union of sets."""

from __future__ import annotations

import random

import pytest

from permitwise.operators.identity import least_of_group
from permitwise.plans import contractors as C


def plain_groups(pairs: list[tuple[str, str]]) -> dict[str, frozenset]:
    group: dict[str, frozenset] = {}
    for a, b in pairs:
        both = group.get(a, frozenset([a])) | group.get(b, frozenset([b]))
        group.update(dict.fromkeys(both, both))
    return group


def test_chains_stars_and_single_pairs_are_joined(spark):
    draw = random.Random(2)
    chain = [f"c{i:03d}" for i in range(60)]
    draw.shuffle(chain)
    pairs = list(zip(chain, chain[1:])) + [("hub", f"h{i}") for i in range(50)] + [("Z", "a"), ("same", "same")]
    pairs += [(f"r{draw.randrange(80)}", f"r{draw.randrange(80)}") for _ in range(50)]
    found = {r.a: r.b for r in least_of_group(spark.createDataFrame(pairs, "a string, b string")).collect()}
    assert found == {a: min(group) for a, group in plain_groups(pairs).items() if a != min(group)}


@pytest.mark.parametrize("folder", ["base", "odd_base"])
def test_contractors_keep_all_their_permits(spark, request, folder):
    base = request.getfixturevalue(folder)
    rows = []
    for r in C.keyed_permits(spark, base).select("licence", "contractor_id", "primary_name", "wait_days").collect():
        licence = r.licence if r.licence and r.licence.upper() != "ID" else None
        found = [x for x in (licence, r.contractor_id if r.primary_name is not None else None) if x is not None]
        if found:
            rows.append((found[0], found[-1], r.wait_days))
    group = plain_groups([(a, b) for a, b, _ in rows])
    expected = {}
    for identifier, members in group.items():
        waits = [w for a, _, w in rows if a in members]
        known = [w for w in waits if w is not None]
        expected[identifier] = (min(members), len(members), len(waits), pytest.approx(sum(known) / len(known)) if known else None)
    got = C.resolve_contractors(spark, base).collect()
    assert {r.identifier: (r.contractor, r.n_identifiers, r.n_permits, r.mean_wait) for r in got} == expected and len(got) == len(expected)

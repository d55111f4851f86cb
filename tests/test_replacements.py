"""Replacement chains and families against a direct walk of random link sets."""

from hypothesis import given, settings
from hypothesis import strategies as st

from sparesight.operators import replacements as rl


def walk(links):
    out = {}
    for start in links:
        seen, cur, steps = {start}, links[start], 1
        while cur in links and cur not in seen:
            seen.add(cur)
            cur, steps = links[cur], steps + 1
        out[start] = (None, None, True) if cur in links else (cur, steps, False)
    return out


def components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for v in list(parent):
        members.setdefault(find(v), set()).add(v)
    return {v: (min(m), len(m)) for m in members.values() for v in m}


@settings(max_examples=8, deadline=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 30), max_size=25))
def test_chain_resolution(spark, links):
    if not links:
        return
    df = spark.createDataFrame(list(links.items()), "pn long, new_pn long")
    got = {r.pn: (r.final_pn, r.steps, r.cyclic) for r in rl.resolve_chains(df).collect()}
    assert got == walk(links)


def test_long_chain(spark):
    links = {i: i + 1 for i in range(1, 300)}
    links[500] = 500
    df = spark.createDataFrame(list(links.items()), "pn long, new_pn long")
    got = {r.pn: (r.final_pn, r.steps, r.cyclic) for r in rl.resolve_chains(df).collect()}
    assert got[1] == (300, 299, False) and got[500] == (None, None, True)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 40), st.integers(1, 40)), min_size=1, max_size=30))
def test_families(spark, pairs):
    df = spark.createDataFrame(pairs, "pn long, new_pn long")
    got = {r.pn: (r.family, r.family_size) for r in rl.families(df).collect()}
    assert got == components(pairs)


def test_families_when_the_smallest_part_sits_at_the_far_end(spark):
    # A path 1 - 400 - 399 - ... - 2: the numbering makes the smallest label
    # travel the whole path, which label propagation does one hop per round.
    order = [1] + list(range(400, 1, -1))
    pairs = list(zip(order, order[1:])) + [(900, 900), (901, 902)]
    df = spark.createDataFrame(pairs, "pn long, new_pn long")
    got = {r.pn: (r.family, r.family_size) for r in rl.families(df).collect()}
    assert got == components(pairs)

"""Trade groups: no move of a single cell may improve them."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

from tripwise.functions.h3 import cell_parent
from tripwise.operators.enrich import enriched_trips
from tripwise.operators.trade import trade_groups
from tripwise.schema import DROPOFF_CELL, ENRICHED_SCHEMA, PICKUP_CELL
from tripwise.sources.tables import read_trips


def modularity(trips, group):
    inner, ends = Counter(), Counter()
    for a, b in trips:
        inner[group[a]] += group[a] == group[b]
        ends.update((group[a], group[b]))
    m = len(trips)
    return sum(inner[g] / m - (n / (2 * m)) ** 2 for g, n in ends.items())


def test_no_single_move_improves_the_groups(spark, data_root):
    enriched = enriched_trips(read_trips(spark, os.path.join(data_root, "sf0.001"))).select(PICKUP_CELL, DROPOFF_CELL).checkpoint()
    trips = [(a, b) for a, b in enriched.collect() if a and b]
    found = trade_groups(enriched).collect()
    group = dict(map(tuple, found))
    assert len(found) == len(group) and set(group) == {c for trip in trips for c in trip}
    members = defaultdict(list)
    for cell, name in group.items():
        members[name].append(cell)
    assert all(name == min(cells) for name, cells in members.items())
    own = modularity(trips, group)
    parents = spark.createDataFrame([(c,) for c in group], "cell string").select("cell", cell_parent("cell", 6)).collect()
    assert own >= modularity(trips, dict(map(tuple, parents)))
    m, ends, trade = len(trips), Counter(), defaultdict(Counter)
    for a, b in trips:
        ends.update((a, b))
        if a != b:
            trade[a][group[b]] += 1
            trade[b][group[a]] += 1
    size = Counter()
    for cell, n in ends.items():
        size[group[cell]] += n
    for cell, n in ends.items():
        here = trade[cell][group[cell]] / m - n * (size[group[cell]] - n) / (2 * m * m)
        there = [trade[cell][g] / m - n * size[g] / (2 * m * m) for g in size if g != group[cell]]
        assert max([0.0, *there]) - here <= 1e-6
    # The gains above are those of the modularity itself.
    cell = next(iter(group))
    gain = -(trade[cell][group[cell]] / m - ends[cell] * (size[group[cell]] - ends[cell]) / (2 * m * m))
    assert abs(modularity(trips, group | {cell: "new"}) - own - gain) < 1e-9


def test_no_trips(spark):
    assert trade_groups(spark.createDataFrame([], ENRICHED_SCHEMA)).count() == 0

"""Test that relay selection matches a brute-force search and avoids quadratic work on hub nodes."""

import random

from pathcast.operators.relays import find_best_relays, find_relay_candidates
from pathcast.operators.sets import with_series_key
from tests.support import frame, values

LEGS_DDL = "set_id long, block int, src_id long, dst_id long, fcast double"


def test_best_relays_match_brute_force_search(spark, tiny_slices):
    rng, nodes = random.Random(3), range(30)
    rates = {
        (set_id, block, src_id, dst_id): float(rng.randrange(4))
        for set_id, block in ((1, 0), (1, None), (2, 0))
        for src_id in nodes
        for dst_id in nodes
        if src_id != dst_id
        and rng.random() < (0.95 if min(src_id, dst_id) < 2 else 0.1)
    }
    expected = set()
    for (*network, src_id, dst_id), direct_rate in rates.items():
        routes = [
            [rates.get((*network, *leg)) for leg in ((src_id, n), (n, dst_id))]
            for n in nodes
        ]
        if relays := [
            (-min(route), n) for n, route in zip(nodes, routes) if None not in route
        ]:
            negated_rate, relay_id = min(relays)
            outcome = (
                direct_rate,
                relay_id,
                -negated_rate,
                len(relays),
                -negated_rate > direct_rate,
            )
            expected.add((*network, src_id, dst_id, *outcome))

    legs = frame(spark, LEGS_DDL, [(*leg, rate) for leg, rate in rates.items()])
    columns = (
        *legs.columns[:4],
        "direct_fcast",
        "relay_id",
        "relay_fcast",
        "n_relays",
        "faster",
    )
    actual = values(find_best_relays(legs), *columns)
    assert len(actual) == len(expected) and set(actual) == expected


def test_candidate_count_is_linear_in_hub_degree(spark):
    legs = [
        (1, 0, *leg, 1.0)
        for n in range(1, 2001)
        for leg in ((0, n), (n, 0), (n, n + 1))
    ]
    assert find_relay_candidates(
        with_series_key(frame(spark, LEGS_DDL, legs))
    ).count() <= len(legs)

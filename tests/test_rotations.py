"""Tests for aircraft rotations across day boundaries, against a sequential Python reference."""

import random
from datetime import datetime, timedelta

import pytest

from legwork.analytics.rotations import find_delay_propagation_chains
from tests.rows import leg, make_legs_df, values


@pytest.mark.parametrize("late_share", [0.6, 0.95, 1.0])
def test_delay_propagation_chains_span_any_number_of_days(spark, late_share):
    rng = random.Random(late_share)

    def sample_delay() -> int | None:
        return (
            rng.randint(16, 90)
            if rng.random() < late_share
            else rng.choice([None, 0, 15])
        )

    legs, scheduled_dep = [], datetime(2026, 1, 1)
    for leg_index in range(400):
        scheduled_dep += timedelta(hours=rng.choice([2, 2, 5, 11, 30, 70]))
        origin, dest = ("AAA", "BBB") if leg_index % 2 else ("BBB", "AAA")
        delays = {
            "dep_delay_minutes": sample_delay(),
            "arr_delay_minutes": sample_delay(),
        }
        legs.append(
            leg(scheduled_dep=scheduled_dep, origin=origin, dest=dest, **delays)
        )

    chains = [[legs[0]]]
    for previous, current in zip(legs, legs[1:]):
        if (
            min(previous["arr_delay_minutes"] or 0, current["dep_delay_minutes"] or 0)
            <= 15
        ):
            chains.append([])
        chains[-1].append(current)
    expected = {
        (
            head["scheduled_dep"],
            len(rest),
            sum(row["dep_delay_minutes"] for row in rest),
        ): 1
        for head, *rest in chains
        if rest
    }

    chains_df = find_delay_propagation_chains(make_legs_df(spark, legs + legs[::3]))
    assert (
        values(chains_df, "scheduled_dep", "followers", "knock_on_minutes") == expected
    )

"""Tests for curation and the general-purpose operators."""

import math
import random
from collections import Counter
from datetime import UTC, date, datetime

import pytest

from legwork.contract import COLUMNS, CURATED_SCHEMA
from legwork.operators import curate
from legwork.operators.joins import repeat_rows
from legwork.operators.percentiles import exact_percentiles
from legwork.operators.ranges import count_points_in_ranges
from legwork.session import create_literal_df
from tests.rows import leg, make_legs_df, values


def test_curate_builds_route_before_filling_null_origin(spark):
    rows = [
        leg(origin="aaa", dest=" bbb ", arr_delay_minutes=0),
        leg(origin="zéd", arr_delay_minutes=61),
        leg(origin=None, arr_delay_minutes=16),
        *[leg(origin="  ", dest="N/A", arr_delay_minutes=None)] * 2,
    ]
    curated_df = curate.curate(
        make_legs_df(spark, rows).drop("ingest_date"), "2026-03-21"
    )
    assert curated_df.schema.toNullable() == CURATED_SCHEMA
    assert values(curated_df, "year", "month", "day") == {(2026, 3, 21): 5}
    assert values(
        curated_df, "origin", "dest", "route", "arr_delay_minutes", "delay_bucket"
    ) == {
        ("AAA", "BBB", "AAA→BBB", 0, "on_time"): 1,
        ("ZÉD", "BBB", "ZÉD→BBB", 61, "60+"): 1,
        ("UNK", "BBB", "BBB", 16, "16-60"): 1,
        ("UNK", None, "", None, "on_time"): 2,
    }


def test_curate_preserves_unknown_columns_and_casts_known_columns(spark):
    schema = """origin string, dest string, `a.b` string,
        cancelled int, flight_date int, distance_miles double"""
    source_df = create_literal_df(spark, [("a", "b", " x ", 2, 20260309, 12.9)], schema)
    assert curate.curate(source_df, date(2026, 1, 2)).collect() == [
        ("A", "B", "x", True, date(2026, 3, 9), 12, "A→B", "on_time", 2026, 1, 2)
    ]


def test_curate_rejects_invalid_arguments(spark):
    legs_df = make_legs_df(spark, [leg()])
    with pytest.raises(ValueError, match="missing required columns: dest"):
        curate.curate(legs_df.drop("dest"), "2026-03-21")
    with pytest.raises(ValueError, match="not a real date"):
        curate.curate(legs_df, "2026-02-30")


def test_select_contract_columns_reorders_and_rejects_extra_or_missing_columns(spark):
    legs_df = make_legs_df(spark, [leg()])
    assert curate.select_contract_columns(
        legs_df.select(*reversed(COLUMNS))
    ).columns == list(COLUMNS)
    with pytest.raises(ValueError, match="outside the contract: ingest_date"):
        curate.select_contract_columns(legs_df)
    with pytest.raises(ValueError, match="missing required columns: equipment"):
        curate.select_contract_columns(legs_df.drop("ingest_date", "equipment"))


def test_normalize_text_preserves_null_tokens_in_exempt_columns(spark):
    legs_df = make_legs_df(spark, [leg(cancellation_code=" NA ", equipment="NA")])
    normalized_df = curate.normalize_text(legs_df, exempt=["cancellation_code"])
    assert values(normalized_df, "cancellation_code", "equipment") == {("NA", None): 1}


def test_fill_missing_ingest_ts_only_fills_nulls(spark):
    legs_df = make_legs_df(spark, [leg(), leg(ingest_ts=None)])
    now = datetime(2026, 3, 8, 2, 30, tzinfo=UTC)
    filled_df = curate.fill_missing_ingest_ts(legs_df, now)
    assert values(filled_df, "ingest_ts", "stamped") == {
        (leg()["ingest_ts"], False): 1,
        (now, True): 1,
    }
    with pytest.raises(ValueError, match="time zone"):
        curate.fill_missing_ingest_ts(legs_df, now.replace(tzinfo=None))


@pytest.mark.parametrize("width", [1, 12, 100, 5000])
def test_range_counts_match_brute_force(spark, width):
    rng = random.Random(width)

    def generate_rows() -> list[tuple]:
        y_values = [None, *range(8)]
        rows = [
            (rng.choice("aaab"), rng.randint(-width, width), rng.choice(y_values))
            for _ in range(600)
        ]
        return rows + rows[:1] * 50

    points, ranges = generate_rows(), generate_rows()
    pair_counts = Counter()
    below_limit_counts = Counter()
    for key, start, limit in ranges:
        for point_key, x, y in points:
            if key == point_key and start <= x <= start + width:
                pair_counts[key] += 1
                below_limit_counts[key] += None not in (y, limit) and y < limit

    input_dfs = [
        create_literal_df(spark, rows, "key string, x bigint, y bigint")
        for rows in (points, ranges)
    ]
    counts_df = count_points_in_ranges(*input_dfs, ["key"], width)
    assert set(values(counts_df)) == {
        (key, pair_counts[key], below_limit_counts[key]) for key in pair_counts
    }


def test_exact_percentiles_use_nearest_rank_method(spark):
    groups = {
        "one": [7],
        "two": [1, 9],
        "many": [number**2 % 37 for number in range(200)],
    }
    rows = [(key, value) for key, group in groups.items() for value in [*group, None]]
    result_df = exact_percentiles(
        create_literal_df(spark, rows, "key string, v int"), ["key"], "v", (50, 99)
    )
    assert set(values(result_df)) == {
        (
            key,
            len(group),
            *(sorted(group)[math.ceil(p * len(group) / 100) - 1] for p in (50, 99)),
        )
        for key, group in groups.items()
    }


def test_repeat_rows_handles_chunk_boundaries(spark):
    counts = {"a": 1, "b": 10, "c": 11, "d": 35}
    df = create_literal_df(spark, counts.items(), "key string, copies bigint")
    assert values(repeat_rows(df, "copies", chunk_size=10)) == counts

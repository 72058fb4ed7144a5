from datetime import date

from legwork.operators import versions
from legwork.plans import merges
from tests.costs import recorded_stages
from tests.rows import leg, make_legs_df, values


def test_upsert_shuffles_existing_rows_once(spark, tmp_path):
    table = merges.get_leg_table(spark, str(tmp_path))
    legs = [
        leg(flight_number=str(n), flight_date=date(2026, 3, 1 + n % 3))
        for n in range(3000)
    ]
    merges.upsert_legs(make_legs_df(spark, legs[3:]), table, "first")
    with recorded_stages(spark) as stages:
        merges.upsert_legs(make_legs_df(spark, legs[:6]), table, "second")
    assert 3000 <= sum(stage.shuffleWriteRecords() for stage in stages) < 3100
    assert values(table.read(), "batch") == {"first": 2997, "second": 3}


def test_skewed_key_is_deduplicated_before_merge(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versions, "MAX_COPIES_IN_TASK", 100)
    table = merges.get_leg_table(spark, str(tmp_path))
    legs = [leg(), *(leg(flight_number=None, arr_delay_minutes=n) for n in range(3000))]
    with recorded_stages(spark) as stages:
        merges.upsert_legs(make_legs_df(spark, legs), table, "first")
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 1000
    expected = {("0042", 7): 1, (None, 2999): 1}
    assert values(table.read(), "flight_number", "arr_delay_minutes") == expected

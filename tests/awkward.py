"""Small synthetic datasets, deliberately corrupted to cover many edge cases.

They include nulls in every column, exact duplicates, tied versions, key skew (one aircraft has a
third of the legs), timestamps in a DST gap, extreme numbers and codes that need escaping in a path.
"""

import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from legwork.contract import FIELDS, HEADER, FieldType
from tests.rows import LANDED_SCHEMA, to_csv_line, leg, format_value

_INGEST_DATES = [date(2026, 2, 28), *(date(2026, 3, day) for day in (2, 3, 9, 11))]
_AIRPORTS = [
    ("AAA", "Ålby", "America/New_York", 40.0, -74.0),
    ("BBB", "Bexford", "America/Chicago", 41.5, -87.5),
    ("CCC", "Corvey", "America/St_Johns", 47.5, -52.5),
    ("DDD", "Dunlow", "Nowhere/Invented", -40.0, 105.0),
    ("EEE", "Eskby", None, None, 3.0),
    ("NAN", "Nanby", "Asia/Kathmandu", 40.0, -74.0),
]
_EDGE_CASE_CODES = [
    " aaa ",
    "Bbb",
    "UNK",
    "n/a",
    "",
    "K/Z",
    "A%2F+",
    "X=1",
    "\tAAA",
    "zéd",
    "007",
]
_EDGE_CASE_TEXTS = [
    "",
    " ",
    "NaN",
    " None ",
    "\tna",
    "na ",
    'say "hi", twice',
    "back\\",
    "𝔘𝔫𝔦",
]
_EDGE_CASE_NUMBERS = [-(2**31), 2**31 - 1, -999, -1, 0, 1, 15, 16, 60, 61, 9999]
_EDGE_CASE_RAW_VALUES = {
    FieldType.TEXT: _EDGE_CASE_TEXTS + _EDGE_CASE_CODES,
    FieldType.INTEGER: "1,234|12.9|-.5|.|+|1e3|2147483648|-2147483648|+007| 4 2 |４２|NA|1d||1.2.3".split(
        "|"
    ),
    FieldType.FLAG: "TRUE|Y| no |0|t|on|2|\ttrue|null|".split("|"),
    FieldType.DATE: "20260309|03/09/2026|2024-02-29|2026-02-29|1900-02-29|2026-3-9| 2026-03-09|".split(
        "|"
    ),
    FieldType.LOCAL_TIME: [
        "2026-03-08 02:30:00",
        "03/08/2026 02:30",
        "2026-03-08T02:30:00",
        "2026-03-08T02:30:00Z",
        "2026-03-08 02:30:00Z",
        "2026-03-08T24:00:00",
        "2026-03-08T10:00:60",
        "2026-04-31T10:00:00",
        "2026-03-08T10:00:00.25",
        "2026-03-08T10:00:00-05:00",
        "n/a",
    ],
}
_EDGE_CASE_RAW_VALUES[FieldType.INSTANT] = _EDGE_CASE_RAW_VALUES[FieldType.LOCAL_TIME]


def write_datasets(folder: Path, seed: int = 7) -> None:
    """Write all seven datasets to ``folder``."""
    rng = random.Random(seed)
    original_legs = legs(rng, 900)
    files, lines = _make_deliveries(rng, original_legs)
    leg_schema = to_arrow_schema(LANDED_SCHEMA)
    airport_columns = ("airport_code", "city", "time_zone", "latitude", "longitude")
    tables = {
        "flight_legs": pa.Table.from_pylist(original_legs, leg_schema),
        "resent_legs": pa.Table.from_pylist(
            _make_resends(rng, original_legs), leg_schema
        ),
        "text_legs": pa.Table.from_pylist(_make_untyped_rows(rng, original_legs[:400])),
        "drop_files": pa.Table.from_pylist(files),
        "drop_lines": pa.Table.from_pylist(lines),
        "store_objects": pa.Table.from_pylist(_make_stored_objects(rng, files, lines)),
        "airports": pa.table(dict(zip(airport_columns, zip(*_AIRPORTS), strict=True))),
    }
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")


def legs(rng: random.Random, count: int) -> list[dict]:
    """Generate ``count`` random legs, plus some corrections and exact duplicates."""
    rows = [_corrupt_row(rng, _random_leg(rng)) for _ in range(count)]
    rows += [
        _make_correction(rng, row)
        for row in rng.choices(rows[: count // 8], k=count // 4)
    ]
    rows += [_random_leg(rng)] * (count // 6) + rng.sample(rows, count // 10)
    rng.shuffle(rows)
    return rows


def _random_leg(rng: random.Random) -> dict:
    def sample_delay() -> timedelta:
        return timedelta(
            minutes=rng.choice([-9, -1, 0, 15, 16, 40, 90]), seconds=rng.choice([0, 30])
        )

    day = date(2026, 3, rng.randint(1, 10))
    minute = rng.choice([rng.randrange(1440), rng.randrange(0, 240, 15)])
    scheduled_dep = datetime(day.year, day.month, day.day) + timedelta(minutes=minute)
    scheduled_arr = scheduled_dep + timedelta(
        minutes=rng.choice([-800, -45, 30, 60, 75, 180])
    )
    dep_delay = sample_delay()
    arr_delay = sample_delay()
    cancelled = rng.random() < 0.1
    ingest_date = rng.choice(_INGEST_DATES)
    return leg(
        flight_date=day,
        airline_code=rng.choice(["QA", "QA", "QB", "QCC"]),
        flight_number=rng.choice(["1", "01"]),
        tail_number=rng.choice(["Q-HOT"] * 5 + [f"Q-{number}" for number in range(10)]),
        origin=rng.choice(_AIRPORTS + _AIRPORTS[:1] * 2)[0],
        dest=rng.choice(_AIRPORTS)[0],
        scheduled_dep=scheduled_dep,
        dep_time=scheduled_dep + dep_delay,
        dep_delay_minutes=dep_delay // timedelta(minutes=1),
        scheduled_arr=scheduled_arr,
        arr_time=scheduled_arr + arr_delay,
        arr_delay_minutes=arr_delay // timedelta(minutes=1),
        cancelled=cancelled,
        cancellation_code=rng.choice(["WX", "NA", "wx", "ATC"]) if cancelled else None,
        diverted=rng.random() < 0.05,
        wheels_off=scheduled_dep
        + dep_delay
        + timedelta(minutes=rng.choice([0, 15, 30, 3000])),
        taxi_out_minutes=rng.randint(0, 40),
        data_source=rng.choice(["gate", "tower", "tower "]),
        ingest_ts=datetime(2026, 3, 8, tzinfo=UTC)
        + timedelta(minutes=45 * rng.randrange(16)),
        ingest_date=ingest_date,
    )


def _corrupt_row(rng: random.Random, row: dict) -> dict:
    for field in FIELDS:
        if rng.random() < 0.03:
            row[field.name] = None
        elif rng.random() < 0.03 and field.kind is FieldType.INTEGER:
            row[field.name] = rng.choice(_EDGE_CASE_NUMBERS)
        elif rng.random() < 0.04 and field.kind is FieldType.TEXT:
            is_code = field.name in ("origin", "dest", "airline_code")
            row[field.name] = rng.choice(
                _EDGE_CASE_CODES if is_code else _EDGE_CASE_TEXTS
            )
    return row


def _make_correction(rng: random.Random, row: dict) -> dict:
    offset = timedelta(hours=rng.choice([-1, 0, 0, 1, 168, 169]))
    return row | {
        "ingest_ts": rng.choice(
            [None, *[row["ingest_ts"] and row["ingest_ts"] + offset] * 5]
        ),
        "arr_delay_minutes": rng.choice([row["arr_delay_minutes"], None, 3, 70]),
        "equipment": rng.choice([row["equipment"], " K1 ", "k1", "é", None]),
    }


def _make_resends(rng: random.Random, rows: list[dict]) -> list[dict]:
    eligible = [
        row
        for row in rows
        if row["ingest_date"] in _INGEST_DATES[1:3] and row["origin"] != "CCC"
    ]
    new_date_rows = [row | {"ingest_date": date(2026, 3, 5)} for row in legs(rng, 16)]
    return [
        _make_correction(rng, row) for row in rng.choices(eligible, k=len(eligible))
    ] + new_date_rows


def _make_untyped_rows(rng: random.Random, rows: list[dict]) -> list[dict]:
    def make_raw_value(row: dict, name: str, kind: FieldType) -> str | None:
        return (
            rng.choice(_EDGE_CASE_RAW_VALUES[kind])
            if rng.random() < 0.3
            else format_value(row[name])
        )

    return [
        {"record_id": record_id}
        | {field.name: make_raw_value(row, field.name, field.kind) for field in FIELDS}
        | {"remarks": rng.choice([None, " long " * 2000, *_EDGE_CASE_TEXTS])}
        | {"ingest_date": row["ingest_date"]}
        for record_id, row in enumerate(rows)
    ]


def _make_deliveries(
    rng: random.Random, rows: list[dict]
) -> tuple[list[dict], list[dict]]:
    def make_csv(header: str = HEADER) -> list[str]:
        records = [to_csv_line(row) for row in rng.sample(rows, 6)]
        return [header, *records, "", records[0]]

    def make_delivery_ending_with(line: str) -> dict[str, list[str]]:
        return {"fine.csv": make_csv(), "legs.csv": [*make_csv(), line]}

    deliveries = [
        {
            "legs.csv": make_csv(),
            "a b/c+d%/legs.csv": make_csv(HEADER.upper()),
            "notes.txt": ["hello"],
        },
        {
            "_late/.legs:1.csv": make_csv(),
            "only header.csv": [HEADER],
            "é[1].csv": make_csv(),
        },
        {"only header.csv": [HEADER]},
        {"legs.CSV": make_csv(), "legs.csv.tmp": make_csv()},
        {"empty.csv": []},
        {"empty.csv": [], "legs.csv": make_csv()},
        {
            "swapped.csv": make_csv(
                HEADER.replace("origin,origin_city,dest", "dest,origin_city,origin")
            )
        },
        {
            "wide.csv": make_csv(f"{HEADER},gate"),
            "blank first.csv": ["", *make_csv()],
            "legs.csv": make_csv(),
        },
        make_delivery_ending_with(HEADER),
        make_delivery_ending_with("   "),
        make_delivery_ending_with(to_csv_line(leg()) + ","),
        make_delivery_ending_with(to_csv_line(leg(distance_miles="４２"))),
        make_delivery_ending_with(to_csv_line(leg(ingest_ts="2026-03-03T04:00:00"))),
        make_delivery_ending_with(
            to_csv_line(leg(flight_date="2026-02-29", cancelled="no"))
        ),
    ]
    files = []
    lines = [{"file_id": -1, "line_no": 1, "line_text": HEADER}]
    for day, delivery in enumerate(deliveries, start=1):
        for path, content in delivery.items():
            file_id, step = len(files), rng.choice([1, 1, 50_000])
            files.append(
                {
                    "file_id": file_id,
                    "ingest_date": date(2026, 3, day),
                    "file_path": path,
                    "modified_at": datetime(2026, 3, day, 12, tzinfo=UTC),
                }
            )
            lines += [
                {"file_id": file_id, "line_no": position * step, "line_text": text}
                for position, text in enumerate(content, start=1)
            ]
    rng.shuffle(lines)
    return files, lines


def _make_stored_objects(
    rng: random.Random, files: list[dict], lines: list[dict]
) -> list[dict]:
    objects = []
    for file in rng.sample(files, len(files) - 5):
        texts = [
            line["line_text"] for line in lines if line["file_id"] == file["file_id"]
        ]
        objects.append(
            {
                "object_key": f"raw/legs/ingest_date={file['ingest_date']}/{file['file_path']}",
                "size_bytes": sum(len(text.encode()) + 1 for text in texts)
                + rng.choice([0, 0, 1]),
                "modified_at": file["modified_at"]
                + timedelta(seconds=rng.choice([-1, 0, 1])),
            }
        )
    other_keys = [
        "raw/legs/ingest_date=2025-12-16/old.csv",
        "raw/legs/ingest_date=2025-12-17/_SUCCESS",
        "raw/legs/ingest_date=2026-02-30/legs.csv",
        "raw/legs/ingest_date=2026-3-1/legs.csv",
        "RAW/legs/ingest_date=2026-03-01/legs.csv",
        "processed/legs/year=2025/month=3/day=16/origin=AAA/old.parquet",
        "processed/legs/year=2025/month=03/day=17/origin=AAA/a.parquet",
        "processed/legs/year=2025/month=3/day=17/origin=BBB/deeper/b.parquet",
        "processed/legs/year=2025/month=3/day=17/origin=CCC.parquet",
        "processed/legs/year=2026/month=3/day=2/origin=AAA/part.parquet.tmp",
        "processed/legs/year=2026/month=13/day=2/origin=AAA/part.parquet",
    ]
    modified_at = datetime(2026, 3, 16, tzinfo=UTC)
    return objects + [
        {
            "object_key": key,
            "size_bytes": rng.choice([0, 5, 2**33]),
            "modified_at": modified_at,
        }
        for key in other_keys
    ]

"""Small extracts made up for the tests, full of damaged text, nulls, ties and extreme values."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from drawlake.sources.datasets import SCHEMAS
from tests.datums import EDGE_CASE_VALUES, encode_datum

HEADER = "Draw Date,Winning Numbers,Multiplier"
NOON = datetime(2025, 6, 22, 12)

EDGE_CASE_DATES = [
    *(
        "2/3/2010",
        "02/29/2020",
        "02/29/2021",
        "02/29/1900",
        "02/29/1500",
        "10/10/1582",
        "13/01/2020",
        "00/10/2020",
    ),
    *(
        "01/01/0001",
        "12/31/9999",
        "01/01/0000",
        "02/03/10",
        "002/03/2010",
        "02/03/02010",
        "０2/03/2010",
    ),
    *(
        " 02/03/2010",
        "02/03/2010 ",
        "\t02/03/2010",
        "2010-02-03",
        " 2010-02-03 ",
        "2010-2-3",
        "2010-02-30",
    ),
    *(
        "02/03/2010 22:30",
        '"02/03/2010"',
        '""',
        "",
        " ",
        "DRAW DATE",
        " Draw Date",
        "Draw Dates",
        "#note",
    ),
]
EDGE_CASE_NUMBERS = [
    *(
        "01 02  03 04 05 06",
        " 1 x -2 +3 4.0 5 6 7 8 9 ",
        "\t1 2 3 4 5 6\t",
        "1\t2 3 4 5 6 7 8",
        "1 2 3 4 5\xa06",
    ),
    *(
        "1 2 3 4 5",
        "1 2 3 4 5 6 x",
        "1 2 3 4 5 x 6",
        "x",
        " ",
        "",
        '"1 2 3 4 5 6"',
        '"1, 2, 3, 4, 5, 6"',
    ),
    *(
        "1 2 3 4 5 32767",
        "1 2 3 4 5 32768",
        "1 2 3 4 5 6 2147483647",
        "1 2 3 4 5 6 2147483648",
        "1 2 3 4 5 ٦",
    ),
    *(
        "0" * 40 + "7 2 3 4 5 0",
        "9" * 50,
        "\f1 2 3 4 5 6\v",
        " ".join(["12"] * 3000),
        "1 2 3 4 5 6\\",
    ),
]
EDGE_CASE_LINE_SUFFIXES = [
    *(
        "",
        ",",
        ",,",
        ",3,",
        ",3,extra",
        ',3,"a, b"',
        ", 3",
        ",3 ",
        ",+3",
        ",-1",
        ",2.0",
        ",x",
        ',"4"',
        ',""',
    ),
    *(",32767", ",32768", ",-32768", ",-32769", ",+", ",007"),
]
EDGE_CASE_STORED_DATES = [
    *(
        None,
        "",
        "2024-02-30",
        "2024-1-05",
        "2024-01",
        " 2024-01-05",
        "2024-01-05 ",
        "01/05/2024",
        "0000-01-01",
    ),
    *("2024-01-05T00:00", "é", "Z", "2024-01-05\n"),
]


def write_extracts(folder: Path, tables: Mapping[str, Iterable[tuple]]) -> str:
    """Write all extracts; those that `tables` leaves out are empty."""
    for name, declared in SCHEMAS.items():
        schema = to_arrow_schema(
            StructType.fromDDL(declared) if isinstance(declared, str) else declared
        )
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, ())
        ]
        random.Random(0).shuffle(rows)
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    chance = random.Random(7)
    return {
        "draw_lines": _lines(chance),
        "draw_files": _make_files(chance),
        "draw_records": _make_records(chance),
        "topic_messages": _make_messages(chance),
        "publish_runs": _make_runs(chance),
        "stored_draws": _make_stored_draws(chance),
        "game_rules": _make_rules(),
        "taxi_trips": _make_trips(chance),
    }


def _result(chance: random.Random) -> tuple[date, list[int], int | None]:
    """One of few possible results, so that the extracts often agree and often nearly do."""
    day = date(2023, 12, 20) + timedelta(chance.randrange(25))
    numbers = random.Random(day.toordinal() * 2 + (chance.random() < 0.15)).sample(
        range(1, 11), 6
    )
    return day, numbers, chance.choice([2, 2, 2, 2, None])


def _lines(chance: random.Random) -> list[tuple]:
    def usual() -> str:
        day, numbers, multiplier = _result(chance)
        return (
            f"{day:%m/%d/%Y},{' '.join(f'{n:02}' for n in numbers)},{multiplier or ''}"
        )

    files = {
        file_id: [HEADER, *(usual() for _ in range(chance.randrange(1, 25)))]
        for file_id in range(10, 26)
    }
    files[1] = [
        HEADER,
        *(f"{day},1 2 3 4 5 6,2" for day in EDGE_CASE_DATES),
        "",
        HEADER,
        " \t ",
        ",,",
        "Draw Date",
    ]
    files[2] = [
        "",
        " ",
        *(f"01/02/2020,{numbers},3" for numbers in EDGE_CASE_NUMBERS),
        "2020-01-02,1 2 3,3",
    ]
    files[3] = [
        '"Draw Date","Winning Numbers",Multiplier',
        *(f"01/03/2020,6 5 4 3 2 1{end}" for end in EDGE_CASE_LINE_SUFFIXES),
    ]
    files |= {
        4: [HEADER],
        5: ["", "  "],
        6: ["01/04/2020;1 2 3 4 5 6;2", "01/0"],
        7: [HEADER],
        -8: files[3],
    }
    files |= {
        26: files[10],
        27: files[10],
        28: files[10][::-1],
        29: files[10] + files[10][-1:],
        2**40: files[11],
    }
    files |= {
        30: ["13/01/2020|1 2 3", "02/01/2020|4"],
        31: ['"3.1.2020"\t1', "2020-01-03;1", "30.2.2020\t1"],
    }
    # Files that each share a draw with the next, numbered in no order.
    chain = chance.sample(range(100, 140), 40)
    files |= {
        file_id: [f"05/05/2005,1 2 3 4 5 {link + end}," for end in (0, 1)]
        for link, file_id in enumerate(chain)
    }

    rows = []
    for file_id, lines in files.items():
        offset = chance.choice([0, 3, 2**33])
        for line in lines:
            rows.append((file_id, offset, line))
            offset += chance.choice([1, 40, 40, 900_000, 2**31])
    return rows


def _make_files(chance: random.Random) -> list[tuple]:
    times = [
        datetime(2025, 3, 31, 23, 59, 59, 999999),
        datetime(2025, 4, 1),
        datetime(2025, 1, 5),
        NOON,
    ]
    listed = [1, 2, 3, 4, 5, -8, *range(10, 25), 27, 28, 29, 50, 51, 2**40]
    return [
        (
            file_id,
            chance.choice([1, 1, 1, 2, 3, None]),
            f"raw/é {file_id % 3}.csv",
            chance.choice(times),
        )
        for file_id in listed
    ]


def _make_records(chance: random.Random) -> list[tuple]:
    arrays = [
        *(
            None,
            [],
            [None],
            [1, 2, 3],
            [40000],
            [1, 2, 3, 4, 5, None],
            [1, 2, 3, 4, 5, 6, None],
        ),
        *([-32768, 32767, 0, -1, 63, 64], [1, 2, 3, 4, 5, -32769], list(range(200))),
        [
            1,
            2,
            3,
            4,
            5,
            6,
            -64,
            -65,
            8191,
            8192,
            2**20 - 1,
            2**20,
            2**27 - 1,
            2**27,
            2**31 - 1,
            -(2**31),
        ],
    ]
    contents = [
        (day.isoformat(), *rest, chance.randrange(2, 9))
        for day, *rest in map(_result, [chance] * 120)
    ]
    contents += [
        ("2024-01-01", numbers, multiplier, 2)
        for numbers in arrays
        for multiplier in (None, -1, 32768)
    ]
    for day in (*EDGE_CASE_STORED_DATES, "確認" * 40):
        contents += [(day, [1, 2, 3, 4, 5, 6], 0, line) for line in (None, 2**31 - 1)]
    return [
        (record_id, chance.choice([1, 2, -3]), *content)
        for record_id, content in enumerate(contents, start=-5)
    ]


def _make_messages(chance: random.Random) -> list[tuple]:
    rows = []
    for topic in ("lottery-topic", "lottery-keyed", "Lottery-Topic", "007", "a/b=c d"):
        usual = [
            encode_datum(day.isoformat(), *rest, chance.randrange(1, 9))
            for day, *rest in map(_result, [chance] * 90)
        ]
        offsets = {0: 0, 1: 0, 7: 3_000_000_000}
        for value in chance.sample(
            [*EDGE_CASE_VALUES, *usual, *usual[:30], *[None] * 12],
            len(EDGE_CASE_VALUES) + 132,
        ):
            partition = chance.choice([0, 0, 1, 7])
            offsets[partition] += chance.choice(
                [1, 1, 1, 2, 2, 70_000 * (partition == 7) + 1]
            )
            moment = NOON + timedelta(
                hours=chance.choice([0, 0, 0, 0, 12, -50]),
                minutes=chance.randrange(12),
                microseconds=chance.choice([0, 0, 0, 1, -1]),
            )
            key = chance.choice(
                [None, b"", b"\xff", b"a", b"A", *(b"%d" % n for n in range(12))]
            )
            run_id = chance.choice([None, 1, 1, 1, 2, 3, 4, 5, 6, 999])
            rows.append(
                (topic, partition, offsets[partition], moment, run_id, key, value)
            )
    rows.append(("lottery-topic", 9, 5, NOON, 1, None, encode_datum()))
    rows += [
        (
            "lottery-keyed",
            partition,
            10**10,
            NOON,
            1,
            b"tie",
            encode_datum(line=partition),
        )
        for partition in (2, 3)
    ]
    return rows


def _make_runs(chance: random.Random) -> list[tuple]:
    ended = NOON + timedelta(minutes=10)
    rows = [
        (1, 1, None, NOON, ended, "committed"),
        (2, 1, 1, NOON, ended, "aborted"),
        (3, 2, 777, NOON, None, None),
        (4, 2, 3, NOON, None, "committed"),
        (5, 1, 5, NOON, ended, "committed"),
        (6, 3, 7, NOON, ended, "COMMITTED"),
        (7, 3, 8, NOON, ended, "committed"),
        (8, 3, 7, NOON, ended, "aborted"),
        (9, 3, None, NOON, None, None),
    ]
    chain = chance.sample(range(100, 170), 70)
    return rows + [
        (run_id, 4, parent, NOON, ended, "aborted")
        for run_id, parent in zip(chain, [None, *chain])
    ]


def _make_stored_draws(chance: random.Random) -> list[tuple]:
    def row(
        game_id: int, day: str | None, numbers: list, multiplier: int | None
    ) -> tuple:
        loaded_at = datetime(2024, 1, 31, 23) + timedelta(
            hours=chance.choice([0, 1, 1, 2, 100])
        )
        return (
            game_id,
            day,
            *numbers,
            multiplier,
            chance.choice([None, 2, 3, 10]),
            loaded_at,
        )

    rows = [
        row(chance.choice([1, 1, 2, 3]), str(day), *rest)
        for day, *rest in map(_result, [chance] * 90)
    ]
    for _ in range(150):
        day = date(2023, 11, 1) + timedelta(chance.randrange(500))
        rows.append(
            row(
                chance.choice([2, 4, 5]),
                str(day),
                chance.sample(range(1, 13), 6),
                chance.randrange(1, 7),
            )
        )
    rows += [row(1, day, [1, 2, 3, 4, 5, 6], None) for day in EDGE_CASE_STORED_DATES]
    rows += [
        row(6, day, [5, 4, 3, 2, 1, 1], 2)
        for day in ("0001-01-01", "1582-10-10", "1995-03-01", "2041-07-09")
    ]
    rows += [
        row(-3, "9999-12-31", [1, 2, 3, 4, 5, 6], -1),
        row(7, None, [None] * 6, None),
    ]
    for place in range(6):
        for odd in (None, 0, -7, 1, 100, 32767):
            rows.append(
                row(
                    1,
                    "2024-01-03",
                    [odd if n == place + 1 else n for n in range(1, 7)],
                    3,
                )
            )
    return rows + rows[::9]


def _make_rules() -> list[tuple]:
    return [
        (1, date(2023, 12, 25), 10, 10, 5, [1, 2, 3, 4, 5, 6, 7]),
        (1, date(2024, 1, 4), 9, 5, None, [1, 3, 3, None]),
        (2, date(2023, 1, 1), 12, 12, 4, [2, 6]),
        (2, date(2024, 3, 1), 12, 12, 4, []),
        (2, date(2024, 6, 1), 5, 12, 4, [7, 0, 9]),
        (2, date(2024, 6, 2), 32767, 12, 1, [7]),
        (4, date(2024, 1, 1), 11, 8, 6, [5]),
        (6, date(1990, 1, 1), 6, 1, 2, [3]),
        (6, date(1997, 1, 1), 6, 1, 2, [1, 4]),
        (6, date(2038, 1, 1), 7, 1, 2, [2]),
        (6, date(2040, 1, 1), 7, 1, 2, [6]),
        (8, date(2024, 1, 1), 50, 20, 5, [1]),
    ]


def _make_trips(chance: random.Random) -> list[tuple]:
    rows = []
    for trip_id in range(-20, 500):
        vendor, base, rate = chance.choice(
            [(2, 3.0, 2.5), (2, 3.0, 2.5), (0, 9.0, 4.0), (None, 1.0, 6.0)]
        )
        distance = chance.lognormvariate(0.7, 0.8)
        fare = (base + rate * distance) * chance.choice(
            [1, 1, 1, 1, 1, 1, 1, 1.02, 0.98, 100, -1]
        )
        rows.append(
            (vendor, trip_id, distance, fare, chance.choice(["N", "n", "Y ", "", None]))
        )
    rows += [
        (2**40, 5, 2.0, 8.0, "N"),
        (-1, 1, 200.0, None, "N"),
        (2, 6, None, None, "only nulls"),
        (None,) * 5,
    ]
    rows += [
        (3, 7, float("nan"), 5.0, "N"),
        (3, 8, 1.0, float("nan"), "N"),
        (3, 9, 1.0, float("inf"), "N"),
    ]
    return (
        rows
        + rows[::7]
        + [(2, 10, 0.0, 3.0, "N"), (2, 15, 200.5, 3.0, "N"), (2, None, 1.0, None, "N")]
    )

"""Generators for small tables with a high proportion of edge-case values.

All data here, including the malformed files and the malicious formulas, is synthetic test data.
"""

import random
from datetime import date, datetime, timedelta

from earnmark.datasets import (
    CLICKS,
    DATASETS,
    FEEDS,
    LANDING_ARCHIVE,
    LOAD_LOG,
    SNAPSHOTS,
    Dataset,
)

UNICODE_NAMES = ["\u00e9", "e\u0301", "\U0001f600", "\uffff"]
ODD_NAMES = [None, "", "NULL", " a", "A", 'q"u,o\nte', *UNICODE_NAMES, "o'k\\"]
SOURCES = ["a", "a", "a", "a", "b", "b", "c", "d", "Default", *ODD_NAMES]
OPERATORS = [*"xxxxyyz", "ring1", "tail", "self", None, "", "X", "\U0001f600"]
BRANDS = ["p", "p", "q", "r", "s", "a", "lonely", None, ""]

DAYS = [
    *(date(2023, 9, 29) + timedelta(n) for n in range(6)),
    *(date(2024, 1, 24) + timedelta(n) for n in range(14)),
    *(date(2024, 2, 27) + timedelta(n) for n in range(5)),
    *(date(2024, 3, 26) + timedelta(n) for n in range(4)),
]
ODD_DATES = [
    *(
        None,
        None,
        None,
        "",
        "NULL",
        "2024-02-30",
        "2023-02-29",
        "2024-13-01",
        "2024-01",
        "45310",
    ),
    *(
        "0000-01-01",
        "0001-01-01",
        "1582-10-10",
        "9999-12-31",
        "12024-01-01",
        "+2024-01-25",
    ),
    *(
        "\t2024-01-25",
        "2024-01-25\n",
        "2024-01-25x",
        "2024-01-255",
        "2024-01-25 \n/",
        "2024/1-25T",
    ),
]
ODD_NUMBERS = [
    *[None] * 6,
    *("", " ", "NULL", "1.0", "1e2", "+", "-", "1 2", "\t1", "1\n"),
    *(
        "４２",
        "2147483647",
        "-2147483648",
        "2147483648",
        "+7",
        " 7  ",
        "-0",
        "0000000000007",
    ),
]
FORMULAS = [
    *(
        "raw_earnings + clicks*10",
        "RAW_EARNINGS - 50",
        "signups*3 + raw_earnings/7",
        "007",
    ),
    *(
        "visits/clicks",
        "--visits - -(2*-raw_earnings)/+3",
        "raw_earnings/0",
        "visits*-1/(0-2)",
    ),
    "999999999999999999*raw_earnings/999999999999999999",
    "raw_earnings" + " + visits*2 - (visits)" * 20,
    *(
        "",
        " ",
        "1.5*visits",
        "abs(visits)",
        "(visits",
        "visits)+(1",
        "1 2",
        "visits clicks",
        "()",
    ),
    *(
        "1234567890123456789",
        "deposits",
        "visits\n",
        "visits; drop table x",
        "clic\u212as",
        "2**3",
    ),
]
OPERATOR_MAPPING_ROWS = [
    *(
        ("x", "X"),
        ("x", "X"),
        ("x", "Y"),
        ("y", None),
        ("y", "Y"),
        (None, "Z"),
        ("z", None),
    ),
    *(
        ("X", "owner"),
        ("owner", "top"),
        ("self", "self"),
        ("", "\uffff"),
        ("", "\U0001f600"),
    ),
    *(("tail", "a tail"), ("a tail", "ring2")),
    *(("ring1", "ring2"), ("ring2", "ring3"), ("ring3", "ring1")),
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate all input tables deterministically from ``seed``."""
    rng = random.Random(seed)
    ids = iter(sorted(rng.sample(range(1, 1 << 40), 200)))
    file_names = [
        "2024-01-25.csv",
        "2024-01-26 0211.csv",
        "2024-01-27.csv.csv",
        "late.csv",
        "Late.csv",
    ]
    timestamps = [
        datetime(2024, month, day) for month in (1, 2, 3) for day in (1, 15, 20)
    ]
    tables = {LOAD_LOG: [], **{dataset.table: [] for dataset in DATASETS}}
    for dataset in rng.choices(FEEDS, k=60) + [*SNAPSHOTS, *SNAPSHOTS]:
        file_id = next(ids)
        name = f"{dataset.name}.csv"
        if dataset in FEEDS:
            name = rng.choice([rng.choice(file_names), f"{rng.choice(DAYS)}.csv"])
        tables[LOAD_LOG].append((file_id, dataset.name, name, rng.choice(timestamps)))
        if dataset in SNAPSHOTS or rng.random() < 0.9:
            tables[dataset.table] += [
                (*row, file_id) for row in _generate_rows(dataset, rng)
            ]
    for feed in FEEDS:
        # Orphan rows with no log entry, and rows that reference another feed's entry.
        for file_id in (next(ids), tables[LOAD_LOG][rng.randrange(60)][0]):
            tables[feed.table] += [
                (*row, file_id) for row in _generate_rows(feed, rng)[:3]
            ]
    for name in ("sent again.csv", "sent again.csv", "and again.csv"):
        file_id, clicks = next(ids), tables[CLICKS.table]
        tables[LOAD_LOG].append((file_id, CLICKS.name, name, rng.choice(timestamps)))
        clicks += [(*row[:-1], file_id) for row in clicks if row[-1] == clicks[0][-1]]
    files = _generate_landing_files(file_names, rng)
    tables[LANDING_ARCHIVE] = [
        (path, rng.choice(timestamps), text) for path, text in files.items()
    ]
    for rows in tables.values():
        rng.shuffle(rows)
    tables["sql_deals"] = [
        (n << 33, *row[:3]) for n, row in enumerate(tables["raw_deals"])
    ]
    return tables


def _generate_rows(dataset: Dataset, rng: random.Random) -> list[tuple]:
    if dataset.name == "central_mapping":
        mappings = [mapping for mapping in OPERATOR_MAPPING_ROWS if rng.random() < 0.95]
        return [(*mapping, rng.choice([None, "US"])) for mapping in mappings]
    count = 14 if dataset.name == "voluum_mapper" else 40
    rows = [
        tuple(_generate_value(dataset, column, rng) for column in dataset.columns)
        for _ in range(count)
    ]
    return rows + rng.choices(rows, k=count // 4)


def _generate_value(dataset: Dataset, column: str, rng: random.Random) -> str | None:
    if column == "date":
        day = rng.choice(DAYS)
        formatted_dates = [
            str(day),
            f"{day} 10:00:0",
            f" {day.year}/{day.month}/{day.day}",
        ]
        return rng.choice(ODD_DATES if rng.random() < 0.15 else formatted_dates)
    if column in dataset.integers:
        return (
            rng.choice(ODD_NUMBERS) if rng.random() < 0.2 else str(rng.randint(-9, 40))
        )
    if column == "comments":
        prefix = rng.choice(["total commision= ", "total commision=", ""])
        formula = rng.choice(FORMULAS if rng.random() < 0.6 else FORMULAS[:10])
        return None if rng.random() < 0.05 else prefix + formula
    choices = {
        "marketing_source": SOURCES,
        "operator": OPERATORS,
        "voluum_brand": BRANDS,
    }
    return rng.choice(choices.get(column, [None, "", "US", "US", "FR"]))


def _generate_landing_files(
    file_names: list[str], rng: random.Random
) -> dict[str, str]:
    def format_field(value: str | None) -> str:
        if value is None:
            return ""
        skip_quoting = value and not set(value) & set('",\n') and rng.random() < 0.8
        return value if skip_quoting else '"' + value.replace('"', '""') + '"'

    def generate_csv(dataset: Dataset) -> str:
        lines = [
            "\ufeffany,header",
            *(",".join(map(format_field, row)) for row in _generate_rows(dataset, rng)),
        ]
        text = "\n".join(lines) + rng.choice(["", "\n"])
        return text.replace("\n", rng.choice(["\n", "\r\n", "\r"]))

    files = {
        "routy.csv": "h\n",
        "other/a.csv": "h\n",
        "Deals.csv": "h\n",
        "a:b/c:d": "",
        "e:f": "",
    }
    for feed in FEEDS:
        new_names = [
            "_2024-01-28.csv",
            "2024-01-29 [a]*%20:#é.csv",
            *rng.sample(file_names[:3], 2),
        ]
        ignored_names = [
            ".p1.2024-01-25.csv",
            ".csv",
            "old/2024-01-25.csv",
            "a.CSV",
            "a.csv.tmp",
        ]
        files.update(
            {
                f"{feed.name}/{name}": generate_csv(feed)
                for name in new_names + ignored_names
            }
        )
        files[f"{feed.name}/late.csv"] = rng.choice(
            ["", "header only", "header only\n"]
        )
        for i, malformed_suffix in enumerate(
            ["\n\n", '\n"open', "\nshort", "\n" + "," * 9]
        ):
            files[f"{feed.name}/{'Late' if i == 0 else i}.csv"] = (
                generate_csv(feed) + malformed_suffix
            )
    for snapshot in SNAPSHOTS:
        files[snapshot.name + rng.choice([".csv", ".csv", "/more.csv"])] = generate_csv(
            snapshot
        )
    return files

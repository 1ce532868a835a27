"""Generate small tables full of edge cases: nulls, duplicates, ties, negative values and malformed text.

All data here, including the corrupted CSV text, is synthetic.
"""

import random

from farmtally.model import COMMODITIES, MONTHS
from tests.building import at, make_delivery, make_report, make_request

# Two names share a code, two differ only in case, one has no reports, and some need quoting.
STATES = [
    *(('ASH, "OLD" VARROW', 1), ("CORVANNA", 2), ("NEW TAVRISH", 3), ("KELDRAY", 4)),
    *(("FENWALLA", 5), ("Fenwalla", 5), ("ÉVANS\\", 6), (" PADDED ", 7), ("AARDEN", 8)),
]
CODES = [1, 1, 2, 2, 2, 3, 4, 5, 6, 7, 99]
EDGE_CASE_VALUES = [
    *(
        None,
        "",
        "  ",
        ",",
        " (D)",
        "0",
        "-0",
        "-1,500",
        "+70",
        " 12 ",
        "1,2,3",
        "007",
        "12\t",
        "\t12",
        "12\n",
    ),
    *(
        "1.5",
        "1e3",
        "-",
        "+-5",
        "1 2",
        "１２",
        "1234567890123456",
        "999,999,999,999",
        "größe, 未確認",
    ),
]
EDGE_CASE_YEARS = [None, -5, 0, 9999]
EDGE_CASE_PERIODS = [None, "", "Apr", "YEAR ", "Year", "APR THRU JUN", "JAN,FEB"]
# The last timestamp falls in a daylight saving gap in the tests' time zone.
TIMESTAMPS = [
    *(
        "2021-12-31 23:59:59.999999",
        "2022-01-01",
        "2022-06-05 23:59:59",
        "2023-01-01",
        "2023-07-31 12:00",
    ),
    *("2024-01-01", "1969-12-29", "2018-11-04 01:10", "2018-11-04 00:30"),
]
HEADERS = [
    "Year,Period,State_ANSI,Value",
    "\ufeffYear,Period,Geo_Level,State_ANSI,Value,Note",
    'Value,"State_ANSI",Year,Period,Value',
    "Year,Period,State_ANSI,value",
    "",
]


def generate_edge_case_tables(seed: int = 5) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    tables = {
        commodity.lower(): _generate_reports(rng, commodity)
        for commodity in COMMODITIES
    }
    return dict(
        tables,
        states=STATES,
        files=_generate_files(rng),
        revisions=_generate_revisions(rng),
        requests=_generate_requests(rng),
    )


def _maybe_edge_case(
    rng: random.Random, default, edge_cases=(None,), odds: float = 0.06
):
    return rng.choice(edge_cases) if rng.random() < odds else default


def _generate_reports(rng: random.Random, commodity: str) -> list[tuple]:
    periods = [*MONTHS, "YEAR"] if commodity in ("Milk", "Cheese") else ["YEAR"]
    rows = []
    for site_id in range(-1, 7 if len(periods) > 1 else 25):
        state_code = CODES[site_id % len(CODES)]
        base_amount = rng.choice([10, 30_000, 60_000_000])
        for year in (year for year in range(2008, 2024) if rng.random() < 0.9):
            odds = rng.choice([0, 0, 0.05, 0.5])
            for period in periods:
                for _ in range(_maybe_edge_case(rng, 1, (0, 2, 3), odds)):
                    value = _maybe_edge_case(
                        rng,
                        f"{base_amount * (1 + -year % 4 + rng.randrange(2)):,}",
                        EDGE_CASE_VALUES,
                        odds,
                    )
                    key = (
                        _maybe_edge_case(rng, year, EDGE_CASE_YEARS, odds / 5),
                        _maybe_edge_case(rng, period, EDGE_CASE_PERIODS, odds),
                    )
                    state_ansi = _maybe_edge_case(
                        rng, state_code, (None, 2, 98), odds / 3
                    )
                    rows.append(
                        make_report(
                            *key,
                            value,
                            state_ansi,
                            _maybe_edge_case(rng, site_id, odds=odds / 3),
                            rng.choice(TIMESTAMPS),
                        )
                    )
    hot_key_rows = [
        make_report(
            2022, periods[0], rng.choice(EDGE_CASE_VALUES), 2, 3, rng.choice(TIMESTAMPS)
        )
        for _ in rows[::2]
    ]
    rows += hot_key_rows + rng.sample(rows, len(rows) // 20)
    rng.shuffle(rows)
    return rows


def _generate_files(rng: random.Random) -> list[tuple]:
    field_values = {
        "Year": (
            "2020",
            ["", "20x0", " 2020", '"2019"', "1234567890", "000000007", "-1"],
        ),
        "Period": ("JAN", ["", "YEAR", '"YEAR"', '""', '"a ""b"", c"', " APR"]),
        "State_ANSI": ("2", ["", "1", "5", "99", "2.0", "٢"]),
        "Value": (
            '"1,200"',
            [
                "",
                " (D)",
                "1,200",
                '"1,200',
                '"1.5"',
                "a.b",
                '"-7"',
                '" "',
                "5\r5",
                '"1,.5"',
            ],
        ),
    }

    def generate_line(header: str) -> str:
        columns = [name.strip('\ufeff"') for name in header.split(",")]
        text = ",".join(
            _maybe_edge_case(
                rng, *field_values.get(name, ("x", ['"see, ""this"""', ""])), 0.25
            )
            for name in columns
        )
        return _maybe_edge_case(rng, text, ("", " ", header, text[:7]), 0.1)

    csv_texts = [None, "", "\ufeff", "\r\n", HEADERS[0], HEADERS[0] + "\r\n"]
    for header in HEADERS * 5:
        line_ending = rng.choice(["\n", "\r\n"])
        csv_texts.append(
            line_ending.join([header, *(generate_line(header) for _ in range(30))])
            + rng.choice(["", line_ending])
        )
    files = [
        make_delivery(file_id, text, rng.choice(COMMODITIES))
        for file_id, text in enumerate(csv_texts)
    ]
    return files + [(-file_id, *rest) for file_id, *rest in files[4:9]]


def _generate_revisions(rng: random.Random) -> list[tuple]:
    rows = []
    for revision_id in rng.sample(range(-500, 500), 400):
        key = (
            _maybe_edge_case(rng, rng.choice(COMMODITIES), (None, "milk")),
            _maybe_edge_case(rng, rng.randrange(3, 9)),
            _maybe_edge_case(rng, rng.choice([2022, 2030])),
            _maybe_edge_case(rng, rng.choice(["APR", "YEAR"]), EDGE_CASE_PERIODS),
        )
        change = (
            _maybe_edge_case(
                rng, rng.choice(["UPSERT", "UPSERT", "DELETE"]), (None, "HOLD")
            ),
            rng.choice(EDGE_CASE_VALUES),
        )
        timestamps = (at(rng.choice(TIMESTAMPS)), at(rng.choice(TIMESTAMPS)))
        key_or_hot_key = _maybe_edge_case(rng, key, [("Milk", 3, 2022, "JAN")], 0.33)
        rows.append(
            (
                revision_id,
                *key_or_hot_key,
                _maybe_edge_case(rng, 3),
                *change,
                *timestamps,
            )
        )
    return rows + rng.sample(rows, 60)


def _generate_requests(rng: random.Random) -> list[tuple]:
    def sample_filter_values(options: list) -> list | None:
        return _maybe_edge_case(rng, rng.choices(options, k=rng.randrange(6)), odds=0.1)

    def generate_grid_settings() -> dict | None:
        settings = {
            "sort_column": rng.choice(
                [None, "state", "year", "commodity", "total_production", "State"]
            ),
            "descending": rng.choice([None, True, False]),
            "state_contains": rng.choice([None, None, "", "A", "év", "%", '"']),
            "page_no": rng.choice([None, 0, 0, 1, 2, -1, 2**31 - 1]),
        }
        return _maybe_edge_case(rng, settings, odds=0.2)

    state_names = [name for name, _ in STATES] + [
        None,
        "",
        "fenwalla",
        "keldray",
        "évans\\",
        "KELDRAY ",
    ]
    rows = []
    for base_id in range(150):
        year_range = (
            rng.choice([None, -9, 2000, 2015, 2022, 2**31 - 1]),
            rng.choice([None, 2007, 2015, 2022, 2030]),
        )
        selection = (
            sample_filter_values(state_names),
            sample_filter_values([*COMMODITIES, None, "milk"]),
            year_range,
            generate_grid_settings(),
        )
        for copy_index in range(_maybe_edge_case(rng, 1, (2, 9), 0.2)):
            rows.append(
                make_request(
                    base_id + copy_index * 2_000 - 70,
                    *selection,
                    rng.choice(["view", "download"]),
                )
            )
    return rows

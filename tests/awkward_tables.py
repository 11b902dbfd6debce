"""Generate a small directory of synthetic Parquet tables that consist mostly of edge cases."""

import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from epistrata.tables import (
    CONFORMED,
    COUNTS,
    DIM_DATE,
    DIM_LOCATION,
    FACTS,
    LOCATION,
    MEASURES,
    RAW,
)
from tests.support import arrow_table, case_row, day, file_name_for_day, raw_row

ALIASES = {
    "Aland*": "Aland",
    "Borvia, Upper": "Borvia",
    "Old Liner": "Liner",
    "Cote": "Côte",
}
EXCLUDED = ["Liner", "Games Village"]

COUNTRIES = [
    "Aland",
    "Aland",
    "aland",
    "Aland*",
    "\tBorvia, Upper\u00a0",
    "\u3000Borvia",
    "Co\u0302te",
    "Cote",
]
DROPPED_COUNTRIES = [None, "Liner", " Old Liner"]
PROVINCES = [
    None,
    None,
    "",
    " ",
    "North",
    " North",
    'Old "Town", East',
    "\uff21",
    "\U0001f600",
    "x" * 3000,
]
NUMBER_STRINGS = [
    None,
    "",
    " ",
    "+012",
    "-5",
    "-0",
    "-0.4",
    "12.7",
    "12.",
    ".5",
    "1.2e3",
    "1E-2",
    " 7 ",
    "1,234",
]
NUMBER_STRINGS += [
    "12d",
    "0x1F",
    "inf",
    "NaN",
    "unknown",
    "\t7",
    "7\n",
    "1e",
    "\u0663",
    "2147483647.9",
]
COORDINATE_STRINGS = [
    None,
    "0",
    "12.3456785",
    "-12.3456785",
    "-0.0000004",
    "0.0000005",
    " 45.5 ",
    "1.5e1",
    "12,5",
    "9.9E",
    "999",
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "pending",
    "2/30/2021 1:00",
    "3/1/2021 25:00",
    "3/1/2021 1:60",
    "3/1/21",
    " 3/1/2021",
]
INVALID_TIMESTAMPS += [
    "2021-03-01",
    "2021-3-1 01:00:00",
    "2021-02-29T01:00:00",
    "2021-03-01 01:00:00Z",
    "13/1/2021",
]
UNDATED_FILE_NAMES = [
    None,
    "notes.csv",
    "02-30-2021.csv",
    "3-1-2021.csv",
    "03-01-2021.CSV",
    "03-01-2021.csv\n",
]

NEW_HEADER = "Province_State,Country_Region,Last_Update,Lat,Long_,Confirmed,Deaths,Recovered,Active"
OLD_HEADER = 'Province/State,"Country/Region",Last Update,Latitude,Longitude,Confirmed,Deaths,Recovered,Active'


def write_edge_case_tables(output_dir, seed=7):
    rng = random.Random(seed)
    cases = _generate_case_rows(rng)
    dates, locations, facts = _generate_star_rows(rng, cases)
    requests, lines = _generate_landing_rows(rng)
    tables = {
        "landing_files": pa.Table.from_pylist(requests).cast(
            pa.schema(
                {
                    "file_name": pa.string(),
                    "http_status": pa.int32(),
                    "header_line": pa.string(),
                    "fetched_at": pa.timestamp("us", "UTC"),
                }
            )
        ),
        "landing_lines": pa.Table.from_pylist(lines),
        "raw_reports": arrow_table(RAW, _generate_raw_rows(rng)),
        "case_reports": arrow_table(CONFORMED, cases),
        "loaded_dates": arrow_table(DIM_DATE, dates).select(["date_id", "full_date"]),
        "loaded_locations": arrow_table(DIM_LOCATION, locations),
        "loaded_facts": arrow_table(FACTS, facts).drop_columns(list(MEASURES)),
        "country_aliases": pa.table(
            {"raw_name": list(ALIASES), "canonical_name": list(ALIASES.values())}
        ),
        "excluded_entities": pa.table({"entity_name": EXCLUDED}),
    }
    for name, table in tables.items():
        shuffled = table.take(rng.sample(range(len(table)), len(table)))
        pq.write_table(shuffled, output_dir / f"{name}.parquet")
    return str(output_dir)


def _random_last_update(rng, offset):
    update_date = day(offset - rng.choice([0, 0, 0, 1, -1, 30, 200]))
    month_day = f"{update_date.month}/{update_date.day}"
    valid_timestamps = [
        f"{month_day}/{update_date:%Y} 7:05",
        f"{month_day}/{update_date:%y} 23:59",
        f"{update_date:%m/%d/%Y}",
        f"{update_date}T00:00:00",
    ]
    return rng.choice(
        [*valid_timestamps, f"{update_date} 23:59:59", rng.choice(INVALID_TIMESTAMPS)]
    )


def _random_number_string(rng):
    return rng.choice(NUMBER_STRINGS) if rng.random() < 0.3 else str(rng.randrange(500))


def _generate_raw_rows(rng):
    rows = []
    # Day 150 is loaded twice. Day -60 is the last day of 2020, whose file name sorts last lexicographically.
    for load_index, offset in enumerate(
        [-60, *range(0, 20, 3), *range(146, 160), 150, 163]
    ):
        loaded_at = datetime(2021, 3, 2, 23, load_index, tzinfo=UTC) + timedelta(
            days=offset + rng.choice([-1, 0, 0, 9])
        )
        for _ in range(40):
            version_suffix = rng.choice(["", "", "_v1"])
            blank_countries = ["", "\u2003"] if offset < 20 else []
            values = {
                "country_region_v1": rng.choice([None, None, "Borvia"]),
                f"country_region{version_suffix}": rng.choice(
                    COUNTRIES + DROPPED_COUNTRIES + blank_countries
                ),
                f"province_state{version_suffix}": rng.choice(PROVINCES),
                f"last_update{version_suffix}": _random_last_update(rng, offset),
                "admin2": rng.choice([None, None, "", "Millby"]),
                "case_fatality_ratio": _random_number_string(rng),
                "_ingested_at": loaded_at,
            }
            values |= {
                column: rng.choice(COORDINATE_STRINGS)
                for column in ("lat", "long_", "latitude_v1", "longitude_v1")
            }
            values |= {column: _random_number_string(rng) for column in COUNTS}
            is_blank = values[f"country_region{version_suffix}"] in blank_countries
            file_name = (
                rng.choice(UNDATED_FILE_NAMES)
                if rng.random() < 0.1 and not is_blank
                else file_name_for_day(offset)
            )
            rows.append(raw_row(3 * len(rows) - 50, file_name, **values))
    return rows


def _generate_case_rows(rng):
    rows = []
    locations = [
        (country, province)
        for country in ("Aland", "Borvia")
        for province in PROVINCES[1:]
    ]
    locations += [
        (country, None) for country in ("aland", "Aland*", "Old Liner", "Côte", "", " ")
    ]
    for country, province in locations:
        count = rng.randrange(50)
        coordinates = (rng.uniform(50, 50.5), rng.uniform(10, 10.9))
        for offset in range(
            rng.choice([-400, -70, 0, 140]),
            rng.choice([30, 152]),
            rng.choice([1, 1, 7, 45]),
        ):
            if -380 < offset < -70:
                continue
            count += rng.choice([0, 0, 3, 20, 25, 30, -4]) + 900 * (rng.random() < 0.02)
            for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 1, 1, 1, 1, 1, 3])):
                row = case_row(
                    0,
                    offset,
                    rng.choice([count] * 30 + [0, -3]),
                    country,
                    province,
                    rng.choice(
                        [coordinates] * 6
                        + [
                            (None, None),
                            (coordinates[0], None),
                            (0, 0),
                            (120.5, -0.000001),
                        ]
                    ),
                    deaths=count // 9 + rng.randrange(2),
                    recovered=count // 2 if offset < 100 else 0,
                    active=rng.randrange(3),
                    source_file=rng.choice(
                        [file_name_for_day(min(offset, 145))] * 8
                        + [None, file_name_for_day(158)]
                    ),
                )
                rows.append(row)
    rows += [case_row(0, 149, index, "Borvia") for index in range(len(rows) // 2)]
    rows += [
        case_row(0, offset, (2**31 - 1) * (offset % 2), "Vastland")
        for offset in range(16)
    ]
    ids = rng.sample(range(-100, 10**6), len(rows))
    return [row | {"id": row_id} for row, row_id in zip(rows, ids, strict=True)]


def _generate_star_rows(rng, cases):
    loaded_dates = [
        report_date
        for report_date in sorted({row["report_date"] for row in cases})
        if report_date < day(135) and report_date != day(100)
    ]
    date_ids = dict(
        zip(loaded_dates, rng.sample(range(1, 300), len(loaded_dates)), strict=True)
    )
    distinct_locations = list(
        {tuple(row[column] for column in LOCATION): row for row in cases}.values()
    )
    loaded_locations = rng.sample(distinct_locations, len(distinct_locations) - 4)
    loaded_locations += [
        row for row in loaded_locations if row["province_state"] is None
    ][:3]
    locations = [
        row | {"location_id": 500 - 3 * index}
        for index, row in enumerate(loaded_locations)
    ]

    facts = {}
    for row in sorted(cases, key=lambda row: row["id"]):
        for location in locations:
            if (
                all(row[column] == location[column] for column in LOCATION)
                and rng.random() < 0.97
            ):
                stale_values = {rng.choice(COUNTS): 1} if rng.random() < 0.02 else {}
                facts[date_ids.get(row["report_date"]), location["location_id"]] = (
                    row | stale_values
                )
    # Add a surplus fact and orphan facts, including ones that reference the next date and location surrogate keys.
    for key in [
        (max(date_ids.values()) + 1, 500),
        (date_ids[loaded_dates[-1]], 501),
        (-1, -1),
        (date_ids[loaded_dates[0]], 497),
    ]:
        facts.setdefault(key, cases[0])
    fact_rows = [
        row | {"date_id": key[0], "location_id": key[1]}
        for key, row in facts.items()
        if key[0] is not None
    ]
    dates = [
        {"date_id": date_id, "full_date": report_date}
        for report_date, date_id in date_ids.items()
    ]
    return (
        dates,
        locations,
        [row | {"cases_id": index + 1} for index, row in enumerate(fact_rows)],
    )


def _generate_landing_rows(rng):
    def format_csv_field(value):
        if value is None:
            return rng.choice(["", "NA", '"null"', '""', "#N/A N/A"])
        needs_quotes = any(char in value for char in ',"\n') or rng.random() < 0.1
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value

    def generate_csv_record(offset):
        values = [
            rng.choice([*PROVINCES, "two\n\nlines,", "na", " NA"]),
            rng.choice(COUNTRIES + DROPPED_COUNTRIES),
        ]
        values += [
            _random_last_update(rng, offset),
            rng.choice(COORDINATE_STRINGS),
            rng.choice(COORDINATE_STRINGS),
        ]
        values += [_random_number_string(rng) for _ in range(rng.choice([4, 4, 4, 1]))]
        return ",".join(map(format_csv_field, values))

    files = {
        file_name_for_day(offset): (
            200,
            rng.choice([NEW_HEADER, OLD_HEADER, "\ufeff" + NEW_HEADER]),
            [rng.choice([generate_csv_record(offset)] * 9 + [""]) for _ in range(25)],
        )
        for offset in [-60, *range(0, 5), *range(150, 170)]
    }
    valid_records = [generate_csv_record(171), generate_csv_record(171)]
    files |= {
        file_name_for_day(170): (404, NEW_HEADER, valid_records),
        file_name_for_day(171): (200, None, valid_records),
        file_name_for_day(172): (200, NEW_HEADER, ["", ""]),
        file_name_for_day(173): (200, NEW_HEADER, [*valid_records, "," * 9]),
        file_name_for_day(174): (200, NEW_HEADER + ",Tests,confirmed", valid_records),
        file_name_for_day(175): (
            200,
            NEW_HEADER + ",Incident_Rate,Incidence_Rate",
            valid_records,
        ),
        file_name_for_day(176): (200, NEW_HEADER, [*valid_records, ",\u00a0,,,,5"]),
        file_name_for_day(177): (
            200,
            "Deaths,Confirmed,Country_Region",
            ["1,22,Aland", "1,22,Aland", " ", ","],
        ),
        file_name_for_day(178): (200, "Tests", valid_records),
        "03-10-2023.csv": (200, NEW_HEADER, valid_records),
        "extra (1)+100%.csv": (200, NEW_HEADER, valid_records),
    }
    fetched_at = datetime(2021, 9, 1, tzinfo=UTC)
    requests = [
        {
            "file_name": name,
            "http_status": status,
            "header_line": header,
            "fetched_at": fetched_at,
        }
        for name, (status, header, _) in files.items()
    ]
    file_lines = [
        (name, text) for name, (_, _, lines) in files.items() for text in lines
    ] + [(file_name_for_day(179), valid_records[0])]
    ids = rng.sample(range(10**6), len(file_lines))
    return requests, [
        {"line_id": line_id, "file_name": name, "line_text": text}
        for line_id, (name, text) in zip(ids, file_lines, strict=True)
    ]

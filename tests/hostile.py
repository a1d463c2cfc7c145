"""Generate a small station network dataset made up almost entirely of edge cases.

All data is synthetic, including the corrupt cells, malformed sheets and invalid timestamps. A few
thousand rows cover cases that occur about once in millions of rows in a real archive.
"""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from fieldsky import schema
from fieldsky.layouts import ERA1A, ERA1B, ERA2, ERA3, Layout, get_layouts_for_year
from tests.builders import make_arrow_table, at, sheet

STATION_IDS = (-3, 0, 1, 2, 3, 4, 5, 6, 7, 2**40)
UNKNOWN_STATION_ID = 99

# Times near a DST gap at midnight, a DST overlap, a leap day, a year boundary and the archive's last day.
_EDGE_CASE_TIMES = (
    "2017-10-14 22:00",
    "2018-02-17 21:00",
    "2016-02-29 01:00",
    "2016-12-31 22:00",
    "2025-11-30 03:00",
)
_BAD_CELLS = (
    None,
    "",
    " ",
    "nan",
    "NaN",
    " none ",
    "NULL",
    "-6999",
    "7999",
    "1,5",
    "INF",
    "-NaN",
    "1d",
    "0x1p2",
)
_EDGE_CASE_NUMBERS = (
    " 2 ",
    "+3",
    ".5",
    "7.",
    "1e1",
    "1E-1",
    "1e999",
    "\t4",
    "4\n",
    "٣",
    "1e",
    ".",
    "1 2",
    "50",
    "50.01",
)
_JULIAN_DAYS = (
    "1",
    "45",
    "47",
    "60",
    "1.5",
    "288",
    "290",
    "365",
    "366",
    "0",
    "367",
    "1e2",
    None,
    "x",
)
_HHMMS = ("0", "15", "30.5", "1275", "2300", "2330", "2400", "2401", "-1", "", "1e999")
_TIMESTAMPS = (
    *(
        "2017-10-15 00:30",
        "2017-10-15 01:30:00",
        "2018-02-17T23:30:00",
        "2018-02-17 23:00 ",
        "2018-02-18",
    ),
    *(
        "2019-12-31 24:00",
        "2019-12-31 24:00:00",
        "2019-12-31 24:00:01",
        "2020-02-29 10:00:00.123456",
        "1990-01-01",
    ),
    *(
        "2021-02-29",
        "2020-13-01",
        " 2020-01-01",
        "2020-01-01 10",
        "2020-01-01 10:00:60",
        "2020-01-01 10:00:00Z",
    ),
    *(
        "2020-01-01 10:00:00.1234567",
        "2020-1-1",
        "2020-01-01\n",
        "2025-11-30 00:00:00",
        "TS",
        "nan",
        None,
    ),
)
_HEADERS = {
    ERA1A: "Dia Juliano;Horario;Tar;UR;Vento;Vento;Rad.Solar;PAR;Rad.Liq.;Niv Tanq;Chuva",
    ERA1B: "Dia Juliano;Horário;Tar;Vento;Vento;Rad.Solar;PAR;Rad.Liq.;UR;Chuva;F.C.S.",
    ERA2: "Dia;Horas;Ｔａｒ;Vento;Dir Ven;Desv. Pad.;Rad. Solar;PAR;Rad.Liq.;ur;Precip",
    ERA3: "TIMESTAMP;RECORD;Tar_AVG;UR_inst;Vvento_ms_AVG;Dvento_G;Qg_AVG;PAR_AVG;Rn_Avg;Chuva_mm;;BattV_Avg",
}
_EXTRA_HEADERS = ("", "", "", ";; nan ;°", ";TAR_avg;TAR", ";Obs.;Obs", ";X;X;X_1")
_YEARS = (1997, 1999, 2000, 2002, 2003, 2015, 2016, 2017, 2023, 2024, 2025)


def _generate_stations(rng: random.Random) -> list[dict]:
    coordinates = [
        (-22.0, -47.0),
        (-22.0, -47.0),
        (-22.1, -47.0),
        (-22.3, -47.05),
        (-22.5, -47.0),
        (-22.01, -47.02),
    ]
    coordinates += [(0.0, 179.95), (0.01, -179.95), (math.nan, -47.0), (None, math.inf)]
    return [
        {
            "station_id": station_id,
            "region_name": rng.choice(["North", "north ", "unknown", "", None]),
            "latitude": latitude,
            "longitude": longitude,
            "interval_minutes": rng.choice([None, 0, -5, 1, 15, 720, 2**31 - 1]),
        }
        for station_id, (latitude, longitude) in zip(STATION_IDS, coordinates)
    ]


def _generate_measures(rng: random.Random, names: tuple[str, ...]) -> dict:
    ranges = {name: schema.VALID_RANGES[name] for name in names if rng.random() < 0.85}
    measures = {
        name: low + (high - low) * rng.randint(0, 8) / 8
        for name, (low, high) in ranges.items()
    }
    return measures | {
        "chuva_mm": rng.choice(
            [None, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.1, 0.3, 0.7, 9.9, 12.0]
        )
    }


def _generate_observations(rng: random.Random) -> list[dict]:
    rows = []
    for station_id in (*STATION_IDS[1:], UNKNOWN_STATION_ID):
        timestamps = [
            at(start) + timedelta(minutes=20 * n)
            for start in _EDGE_CASE_TIMES
            for n in range(30)
        ]
        timestamps += [
            at(f"{year}-12-01 15:00") + timedelta(days=n)
            for year in range(2010, 2016)
            for n in range(45)
        ]
        timestamps += [at("1969-12-31 02:59:59.5"), at("1990-01-01 02:00:00.000001")]
        stuck_reading = {
            rng.choice(["tar_avg", "ur_inst", "vvento_ms_avg"]): rng.choice(
                [20.0, None]
            )
        }
        for i, recorded_at in enumerate(timestamps):
            for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 1, 1, 2])):
                metadata = {
                    "equipment_era": rng.choice(
                        ["Era 2", "Era 3", "Era 3", "era 3", "", None]
                    ),
                    "source_url": rng.choice(
                        [
                            f"sheet-{recorded_at.year}",
                            f"sheet-{recorded_at.year}",
                            "sheet-2025",
                            None,
                        ]
                    ),
                }
                measures = _generate_measures(rng, schema.MEASURES) | (
                    stuck_reading if i // 40 % 3 == 0 else {}
                )
                rows += [
                    {
                        "station_id": station_id,
                        "recorded_at": recorded_at,
                        **metadata,
                        **measures,
                    }
                ] * rng.choice([1, 1, 2])
    return [*rows, {"station_id": STATION_IDS[0], "recorded_at": at("2020-01-01")}]


def _generate_cells(rng: random.Random, layout: Layout) -> dict:
    raw_values = {
        cell: rng.choice(
            [*_BAD_CELLS, *_EDGE_CASE_NUMBERS, *map(str, range(0, 120, 3))]
        )
        for cell in layout.cells
    }
    time_choices = [_TIMESTAMPS] if layout.has_timestamp else [_JULIAN_DAYS, _HHMMS]
    return raw_values | {
        cell: rng.choice(choices)
        for cell, choices in zip(layout.time_cells, time_choices)
    }


def _generate_bronze_rows(rng: random.Random, layout: Layout) -> list[dict]:
    rows = []
    for _ in range(300):
        year = rng.choice(
            [year for year in _YEARS if layout in get_layouts_for_year(year)]
        )
        lineage = {
            "source_year": str(year),
            "source_url": f"sheet-{year}",
            "ingested_at": f"{year}-12-31T06:00:00Z",
        }
        rows += [
            {
                "station_id": rng.choice(STATION_IDS),
                **_generate_cells(rng, layout),
                **lineage,
            }
        ] * rng.choice([1, 1, 3])
    return [{**row, "row_no": i * 2} for i, row in enumerate(rows)]


def _generate_sheet_content(rng: random.Random, year: int) -> bytes | None:
    def generate_section(layout: Layout) -> list[str]:
        widths = rng.choices([0, 3, 30, 30, 30], k=rng.randint(0, 9))
        rows = [list(_generate_cells(rng, layout).values())[:width] for width in widths]
        lines = [
            ";".join((cell or "").replace("\n", "\r") for cell in row) for row in rows
        ]
        return [_HEADERS[layout] + rng.choice(_EXTRA_HEADERS), *lines, *lines[:1]]

    content = sheet(year, *map(generate_section, get_layouts_for_year(year)))
    corrupted = [
        None,
        b"",
        b"\n",
        b"one line",
        content + b"\xe7",
        content[:40],
        content[:-1],
        content + b"\r",
        content + b"\n",
    ]
    return rng.choice([*corrupted, content.replace(b"\n", b"\r\n"), *[content] * 10])


def _generate_sheet_files(rng: random.Random) -> list[dict]:
    years = [
        *rng.choices([year for year in _YEARS if year != 2016], k=90),
        2016,
        2016,
        2016,
        2016,
    ]
    return [
        {
            "file_id": file_id,
            "station_id": rng.choice(STATION_IDS[:5]),
            "source_year": year,
            "source_url": f"sheet-{year}",
            "fetched_at": at("2025-11-01") + timedelta(days=rng.randint(0, 3)),
            "content": _generate_sheet_content(rng, year),
        }
        for file_id, year in zip(rng.sample(range(-100, 100), len(years)), years)
    ]


def _generate_catalog(rng: random.Random) -> list[dict]:
    table_names = [f"raw_{year}" for year in _YEARS] + [
        "raw_2016_s1",
        "raw_2016_s2",
        "raw_2017_s1",
        "raw_",
        "raw_19999",
    ]
    table_names += [
        "RAW_2024",
        "old_raw_2003",
        "raw_backup",
        "raw_x_raw_1990",
        "scratch",
        "",
    ]
    return [
        {"station_id": s, "table_name": name}
        for s in STATION_IDS
        for name in table_names
        if rng.random() < 0.5
    ]


def _generate_feed(rng: random.Random) -> list[dict]:
    epsilon = timedelta(microseconds=1)
    late_threshold = timedelta(hours=48)
    delays = [
        -epsilon,
        timedelta(days=-20),
        late_threshold,
        late_threshold + epsilon,
        late_threshold * 2,
        late_threshold / 2,
    ]
    delays += [timedelta(minutes=n) for n in range(9)]
    rows = []
    for message_id in rng.sample(range(10_000), 1_500):
        recorded_at: datetime = at(_EDGE_CASE_TIMES[-1]) + timedelta(
            hours=rng.randint(0, 170)
        )
        message = {
            "message_id": message_id,
            "station_id": rng.choice([*STATION_IDS[:5], 1, 1, None]),
            "recorded_at": recorded_at if rng.random() < 0.97 else None,
            "received_at": recorded_at + rng.choice(delays),
            **_generate_measures(rng, schema.FEED_MEASURES),
            rng.choice(schema.FEED_MEASURES): rng.choice(
                [math.nan, -6999.0, math.inf, rng.randint(13, 50) * 1.0]
            ),
        }
        rows += [message] * rng.choice([1, 1, 1, 3])
    return rows


def _generate_crops() -> list[dict]:
    coefficients = {"kc_ini": 0.4, "kc_mid": 1.1, "kc_end": 0.6}
    return [
        {
            "crop": "oat",
            "base_temp_c": 5.0,
            "season_days": 30,
            "maturity_gdd": 150.0,
            **coefficients,
        },
        {
            "crop": "açaí",
            "base_temp_c": 18.5,
            "season_days": 400,
            "maturity_gdd": None,
            **coefficients,
            "kc_ini": None,
        },
        {
            "crop": "cress",
            "base_temp_c": 5.0,
            "season_days": 1,
            "maturity_gdd": 0.0,
            **coefficients,
        },
        {"crop": "moss", "base_temp_c": -2.0, "season_days": 0},
        {"crop": "Fern", "base_temp_c": 60.0, "season_days": None},
    ]


def _generate_plantings(rng: random.Random) -> list[dict]:
    dates = [
        date(2011, 12, 1),
        date(2012, 12, 20),
        date(2013, 11, 15),
        date(2001, 1, 1),
        None,
    ]
    return [
        {
            "planting_id": planting_id,
            "station_id": rng.choice([*STATION_IDS, None]),
            "crop": rng.choice(
                [
                    "oat",
                    " OAT ",
                    "oat",
                    "AÇAÍ",
                    "cress",
                    "moss",
                    "Fern",
                    "\toat",
                    "rye",
                    None,
                ]
            ),
            "planted_on": rng.choice(dates),
            "area_ha": rng.choice([None, 0.0, 2.5]),
        }
        for planting_id in range(200)
    ]


def write_tables(output_dir: Path, seed: int = 0) -> None:
    """Write each input table as Parquet, in random row order and with small row groups."""
    rng = random.Random(seed)
    tables = {
        "stations": (schema.STATIONS, _generate_stations(rng)),
        "observations": (schema.OBSERVATIONS, _generate_observations(rng)),
        **{
            f"bronze_{layout.name}": (layout.schema, _generate_bronze_rows(rng, layout))
            for layout in _HEADERS
        },
        "bronze_catalog": (schema.BRONZE_CATALOG, _generate_catalog(rng)),
        "sheet_files": (schema.SHEET_FILES, _generate_sheet_files(rng)),
        "logger_feed": (schema.LOGGER_FEED, _generate_feed(rng)),
        "crops": (schema.CROPS, _generate_crops()),
        "plantings": (schema.PLANTINGS, _generate_plantings(rng)),
    }
    for name, (ddl, rows) in tables.items():
        rng.shuffle(rows)
        pq.write_table(
            make_arrow_table(ddl, rows),
            output_dir / f"{name}.parquet",
            row_group_size=1_000,
        )

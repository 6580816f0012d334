"""Synthetic input tables dominated by edge cases.

Values are sampled from short lists of thresholds, ties and extremes, and timestamps from a half-hour grid, so that
rows fall exactly on every query boundary. Malformed documents are intentional.
"""

import copy
import json
import math
from datetime import date, datetime, timedelta
from random import Random

from tests import builders
from tests.builders import NOON, hours, to_epoch_seconds

NAMES = [
    "Aldby",
    "Aldby",
    "aldby",
    "Aldby ",
    "Brüm/Öst",
    "Zed's End",
    "\U0001f30dton",
    "Ａ",
    "",
    None,
]
COUNTRIES = ["XA", "XA", "XB", "", None]
POSITIONS = [
    *[
        (50.0, 0.0),
        (50.0, 0.25),
        (50.0, -0.25),
        (50.4, 0.0),
        (51.0, 1.0),
        (-0.1, -0.1),
        (-15.0, -5.0),
    ],
    *[
        (90.0, 0.0),
        (90.0, 77.0),
        (89.8, -120.0),
        (-90.0, 10.0),
        (0.0, 180.0),
        (0.0, -180.0),
        (0.2, 179.9),
    ],
    *[(None, 0.0), (50.0, None), (91.0, 0.0), (0.0, -181.0)],
]
TEMPERATURES = [
    -91.0,
    -90.0,
    -15.0,
    -0.04,
    0.25,
    0.35,
    1.005,
    10.0,
    18.0,
    32.0,
    60.0,
    1234.55,
    None,
]
CONDITIONS = ["Clear", "Rain", "Thunderstorm", "rain", "Snow", None]
DESCRIPTIONS = [
    "sand/dust whirls",
    "LIGHT rain",
    "o'clock 3rd show-ers",
    "éclair über",
    "",
    None,
]
INVALID_VALUES = [
    None,
    "12",
    "",
    True,
    1.5,
    2**40,
    [],
    [1],
    {},
    {"3h": "x"},
    "2025-02-30T00:00:00",
    "2025-03-01T00:00:00Z",
]
MALFORMED_BODIES = [
    None,
    "",
    "  ",
    "[]",
    "null",
    '"text"',
    "<html>502</html>",
    "{}",
    '{"cod": "404", "message": null}',
]
STATIONS = ["S1", "S2", "S3", "s1"]
LOCATIONS = ["FIPS:UK", "FIPS:UK", "CITY:1", "", None]
DATATYPES = ["TMAX", "TMIN", "PRCP", "SNOW", "AWND", "tmax"]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all twelve input tables."""
    rng = Random(seed)
    return {
        "weather_current": _simulate_fetch_log(
            rng, _random_readings(rng), ("id", "dt")
        ),
        "weather_forecast": _simulate_fetch_log(rng, _slots(rng), ("forecast_id",)),
        "climate_data": _simulate_fetch_log(rng, _random_records(rng), ("record_id",)),
        "current_payloads": _payloads(
            rng, "current", [_random_current_document(rng) for _ in range(300)]
        ),
        "forecast_payloads": _payloads(
            rng, "forecast", [_random_forecast_document(rng) for _ in range(200)]
        ),
        "climate_payloads": _payloads(
            rng, "climate", [_random_climate_document(rng) for _ in range(200)]
        ),
        "air_payloads": _random_air_payloads(rng),
        "gazetteer": [
            {**_place(rng), "id": site_id, "city_name": rng.choice(NAMES[:-1])}
            for site_id in range(60)
        ],
        "station_inventory": [_random_station_listing(rng) for _ in range(50)],
        "city_requests": [
            _random_city_request(rng, request_id) for request_id in range(40)
        ],
        "point_requests": [
            {
                "request_id": request_id,
                **_random_position(rng),
                "requested_at": _random_time(rng, 5),
            }
            for request_id in range(300)
        ],
        "climate_requests": [
            _random_climate_request(rng, request_id) for request_id in range(60)
        ],
    }


def _random_time(rng: Random, days_back: float, days_ahead: float = 0.25) -> datetime:
    return NOON + hours(rng.randint(int(-48 * days_back), int(48 * days_ahead)) / 2)


def _random_position(rng: Random) -> dict:
    return dict(zip(("latitude", "longitude"), rng.choice(POSITIONS)))


def _place(rng: Random) -> dict:
    return {
        "city_name": rng.choice(NAMES),
        "country_code": rng.choice(COUNTRIES),
        **_random_position(rng),
    }


def _random_weather(rng: Random) -> dict:
    return {
        **{
            name: rng.choice(TEMPERATURES)
            for name in ("temperature", "feels_like", "temp_min", "temp_max")
        },
        "humidity": rng.choice([-1, 0, 70, 71, 72, 100, 101, None]),
        "pressure": rng.choice([849, 850, 1012, 1013, 1100, None]),
        "wind_speed": rng.choice([-1.0, 0.0, 0.3, 4.65, 13.9, 17.2, None]),
        "wind_deg": rng.choice([-1, 0, 22, 23, 180, 337, 338, 360, 361, None]),
        "timezone": rng.choice([0, 0, 19800, -43200, None]),
        "weather_main": rng.choice(CONDITIONS),
        "weather_description": rng.choice(DESCRIPTIONS),
    }


def _simulate_fetch_log(
    rng: Random, rows: list[dict], key_columns: tuple[str, ...]
) -> list[dict]:
    """Duplicate and shuffle rows. Rows with the same key and fetch time are exact duplicates, as in a real log."""
    unique_rows = list(
        {
            (*[row[name] for name in key_columns], row["extracted_at"]): row
            for row in rows
        }.values()
    )
    log = (
        unique_rows
        + rng.choices(unique_rows, k=len(unique_rows) // 10)
        + unique_rows[:1] * 100
    )
    rng.shuffle(log)
    return log


def _random_readings(rng: Random) -> list[dict]:
    rows = []
    for site_id in [-5, 2**40, *range(14)]:
        default_location = _place(rng)
        for days_back in [8] * 110 + [40] * 60 + [800] * 25:
            dt = _random_time(rng, days_back) - rng.choice(
                [timedelta(0)] * 9 + [timedelta.resolution]
            )
            for _ in range(rng.choice([1, 1, 1, 2])):
                extracted_at = dt + hours(rng.choice([-1, 0, 0, 0, 0.5, 13, 400]))
                location = default_location if rng.random() < 0.9 else _place(rng)
                row = builders.reading(
                    dt,
                    id=site_id,
                    extracted_at=extracted_at,
                    **location,
                    **_random_weather(rng),
                )
                is_sensor_stuck = site_id in (1, 2, 3) and rng.random() < 0.9
                rows.append(row | {"temperature": 10.0} if is_sensor_stuck else row)
    return rows


def _slots(rng: Random) -> list[dict]:
    rows = []
    for _ in range(3000):
        forecast_time = _random_time(rng, 4, 7) + hours(rng.choice([0, 0, 0, 0.25]))
        issued_at = forecast_time - hours(rng.choice([-1, 0, 1, 2, 23.5, 24, 50]))
        pop = rng.choice([-0.1, 0.0, 0.125, 0.3, 0.7, 0.995, 1.0, 1.1, None])
        values = {
            **_place(rng),
            **_random_weather(rng),
            "pop": pop,
            "extracted_at": issued_at,
        }
        values |= {
            name: rng.choice([0.0, 0.0, 1.25, None]) for name in ("rain_3h", "snow_3h")
        }
        rows.append(builders.slot(forecast_time, site=rng.randrange(2), **values))
    return rows


def _random_records(rng: Random) -> list[dict]:
    rows = []
    for station, num_days in zip(STATIONS, (1200, 500, 45, 3)):
        for days_back in range(num_days):
            day = date(2025, 3, 13) - timedelta(days_back)
            seasonal_mean = float(round(10 + 17 * math.sin(days_back / 58)))
            for datatype in DATATYPES:
                for fetch_index in range(rng.choice([0] + [1] * 20 + [2] * 3)):
                    is_precipitation = datatype in ("PRCP", "SNOW")
                    value = (
                        rng.choice([0.0, 0.0, 0.9, 1.0, 10.0])
                        if is_precipitation
                        else seasonal_mean + rng.randint(-1, 1)
                    )
                    overrides = {
                        "attributes": rng.choice([None, "", ",,E", ",X,", "T"]),
                        "location_id": "CITY:1",
                    }
                    overrides["extracted_at"] = NOON + hours(fetch_index)
                    rows.append(
                        builders.station_record(
                            day,
                            datatype,
                            rng.choice([value] * 30 + [None]),
                            station,
                            **overrides,
                        )
                    )
    return rows


def _random_extracted_at(rng: Random) -> dict:
    return {"extracted_at": (NOON + hours(rng.choice([-1, 0, 1, 1.0001]))).isoformat()}


def _random_current_document(rng: Random) -> dict:
    site = {"id": rng.choice([1, 2, 2**40, 2**60 + 1]), "name": rng.choice(NAMES[:-1])}
    observation = {
        "dt": to_epoch_seconds(_random_time(rng, 0.5, 1)),
        "temp": rng.uniform(-20, 40),
    }
    return builders.current_document(**site, **observation, **_random_extracted_at(rng))


def _random_forecast_document(rng: Random) -> dict:
    optional_fields = {"pop": 0.5, "rain": {"3h": 1}, "snow": {"3h": 0.25}}
    items = [
        builders.weather_measurements(
            rng.uniform(-20, 40),
            dt=to_epoch_seconds(_random_time(rng, 0.1, 0.2)),
            **optional_fields,
        )
        for _ in range(rng.randrange(4))
    ]
    return builders.forecast_document(*items, **_random_extracted_at(rng))


def _random_climate_document(rng: Random) -> dict:
    items = [
        builders.climate_item(
            str(date(2025, 3, 16) - timedelta(rng.randrange(35))),
            rng.uniform(-5, 5),
            station=rng.choice([*STATIONS, "S9"]),
            datatype=rng.choice(DATATYPES),
            attributes=",,E",
        )
        for _ in range(rng.randrange(4))
    ]
    envelope = rng.choice(
        [{"location_id": "FIPS:UK"}, {"query_params": {"locationid": "FIPS:UK"}}, {}]
    )
    return builders.climate_document(
        *items,
        *items[: rng.choice([0, 0, 0, 1])],
        **envelope,
        **_random_extracted_at(rng),
    )


def _random_air_payloads(rng: Random) -> list[dict]:
    def make_item() -> dict:
        readings = {
            "main": {"aqi": rng.randint(1, 5)},
            "components": {"pm2_5": rng.uniform(0, 50)},
        }
        return {"dt": to_epoch_seconds(_random_time(rng, 1)), **readings}

    documents = [
        {"list": [make_item() for _ in range(rng.randrange(4))]} for _ in range(150)
    ]
    return [
        {
            **row,
            "id": rng.randrange(20),
            **_random_position(rng),
            "extracted_at": _random_time(rng, 0.1),
            "source": "test",
        }
        for row in _payloads(rng, "air", documents)
    ]


def _payloads(rng: Random, kind: str, documents: list[dict]) -> list[dict]:
    rows = builders.payload_rows(
        kind, *[_fuzz_body(rng, document) for document in documents], *MALFORMED_BODIES
    )
    landing_times = [
        datetime(2025, 3, 9, 2, 30, 0, 120000),
        NOON + hours(6),
        NOON + hours(9),
        NOON + hours(30),
    ]
    landing_times.append(NOON + hours(40))
    return [
        row | {"city": rng.choice(NAMES[:-1]), "landed_at": rng.choice(landing_times)}
        for row in rows
    ]


def _fuzz_body(rng: Random, document: dict) -> str:
    """Serialize to compact or indented JSON, sometimes truncated or padded. Drop or corrupt one value half the time."""
    document = json.loads(json.dumps(document))
    if rng.random() < 0.5:
        parent, key = rng.choice(list(_walk_json(document)))
        if isinstance(parent, dict) and rng.random() < 0.2:
            del parent[key]
        else:
            is_timestamp = key in ("dt", "sunrise", "sunset")
            parent[key] = copy.deepcopy(
                rng.choice(
                    [
                        value
                        for value in INVALID_VALUES
                        if not (is_timestamp and value == 2**40)
                    ]
                )
            )
    text = json.dumps(
        document, indent=rng.choice([None, 2]), ensure_ascii=rng.random() < 0.5
    )
    return rng.choice(
        [text] * 30
        + [f"\n {text}\n", text[:-1], text[: len(text) // 2], f"{text}}}", f"[{text}]"]
    )


def _walk_json(value: object):
    if isinstance(value, dict | list):
        for key in value if isinstance(value, dict) else range(len(value)):
            yield value, key
            yield from _walk_json(value[key])


def _random_station_listing(rng: Random) -> dict:
    return {
        "station_id": rng.choice([*STATIONS, "S9"]),
        "station_name": rng.choice(NAMES),
        "dataset_id": rng.choice(["GHCND", "GHCND", "GSOM", "ghcnd"]),
        "category_id": rng.choice(["TEMP", "PRCP", None]),
        "datatype": rng.choice(DATATYPES),
        "location_id": rng.choice(LOCATIONS),
        **_random_position(rng),
    }


def _random_city_request(rng: Random, request_id: int) -> dict:
    names = [
        rng.choice(["", " ", "\t", "\r\n"]) + name
        for name in rng.choices([*NAMES[:-1], "Nowhere"], k=5)
    ]
    return {
        "request_id": request_id,
        "cities": rng.choice([",".join(names)] * 8 + [None, ""]),
        "country_code": rng.choice(COUNTRIES),
        "max_matches": rng.choice([None, -1, 0, 1, 3, 2**31 - 1]),
    }


def _random_climate_request(rng: Random, request_id: int) -> dict:
    dates = [
        None,
        None,
        date(1900, 1, 1),
        date(2024, 12, 31),
        date(2025, 2, 28),
        date(2025, 3, 1),
        date(2999, 1, 1),
    ]
    return {
        "request_id": request_id,
        "dataset_id": rng.choice([None, None, "GHCND", "GSOM", "NONE"]),
        "station_id": rng.choice([None, None, *STATIONS]),
        "location_id": rng.choice(LOCATIONS),
        "datatypes": rng.choice(
            [None, [], [None], ["PRCP", "PRCP"], ["tmax", None, "TMIN"]]
        ),
        "start_date": rng.choice(dates),
        "end_date": rng.choice(dates),
    }

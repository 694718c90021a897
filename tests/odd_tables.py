"""A small dataset of edge cases and dirty data. All content, including malformed text, is synthetic."""

import random
from datetime import date, timedelta

from tests.rows import (
    BASELINE_PRICE,
    CUTOFF,
    GAS,
    HOME_PRICE,
    HOUR_MS,
    LIGNITE,
    LOAD,
    NUCLEAR,
    SOLAR,
    STORAGE,
    WIND,
    Point,
    make_bucket_response,
    days,
    index,
    to_json_line,
    midnight_ms,
    point,
    make_fetch_run,
    make_upload,
)

YEAR_2023 = midnight_ms("2023-01-01")
ERROR_PAGE = "<html>try again later</html>"


def make_edge_case_tables() -> dict[str, list[tuple]]:
    return {
        "raw_points": raw_points(),
        "provisional_points": raw_points(),
        "landing_files": _make_uploads(),
        "study_settings": _make_study_settings(),
        **_make_fetch_tables(),
    }


def raw_points() -> list[Point]:
    rng = random.Random(7)
    rows = [
        *_make_daily_series(rng),
        *_make_intraday_series(rng),
        *_make_edge_case_points(),
    ]
    rows_to_revise = rng.sample(rows, 150)
    for row, fetched_at in zip(
        rows_to_revise, ["2023-06-01 23:59", "2026-12-01 12:00"] * 75, strict=True
    ):
        value = rng.choice([None, row.value, rng.randrange(-8, 400) / 4])
        rows.append(point(row.timestamp_ms, value, *row[:3], fetched=fetched_at))
    rows += rng.sample(rows, 80)
    rng.shuffle(rows)
    return rows


def _make_daily_series(rng: random.Random) -> list[Point]:
    rows = []
    for day in days(CUTOFF - timedelta(days=38), 76):
        wind = rng.randrange(2000)
        load = rng.randrange(2500, 3500)
        values = {
            WIND: wind,
            LOAD: load * (10 if day == date(2023, 4, 1) else 1),
            LIGNITE: 640 if day.day in range(3, 9) else rng.randrange(-5, 900),
            NUCLEAR: 800 if day < CUTOFF else 0 if day.month == 4 else None,
            HOME_PRICE: round((load - 2 * wind) / 20 + rng.gauss(0, 5), 2),
            BASELINE_PRICE: round(rng.gauss(60, 30), 2),
        }
        rows += [
            point(day, value, filter_id)
            for filter_id, value in values.items()
            if rng.random() > 0.04
        ]
        constant_values = {HOME_PRICE: 0, BASELINE_PRICE: 0, SOLAR: 0, LOAD: 12.5}
        rows += [
            point(day, value, filter_id, "AT")
            for filter_id, value in constant_values.items()
        ]
    return rows


def _make_intraday_series(rng: random.Random) -> list[Point]:
    rows = []
    for day, hours in (("2023-03-26", 23), ("2023-10-29", 25), ("2023-10-30", 7)):
        start_ms = midnight_ms(day)
        for timestamp_ms in range(start_ms, start_ms + hours * HOUR_MS, HOUR_MS):
            rows.append(point(timestamp_ms, 10, SOLAR, resolution="hour"))
            rows.append(
                point(
                    timestamp_ms, rng.randrange(-30, 20), HOME_PRICE, resolution="hour"
                )
            )
        for timestamp_ms in range(start_ms, start_ms + hours * HOUR_MS, HOUR_MS // 4):
            rows.append(
                point(
                    timestamp_ms, rng.randrange(40), STORAGE, resolution="quarterhour"
                )
            )
        rows.append(
            point(start_ms + 2 * HOUR_MS, -3, HOME_PRICE, resolution="quarterhour")
        )
        rows.append(point(day, 10 * hours, SOLAR))
    return rows


def _make_edge_case_points() -> list[Point]:
    range_boundaries = ["2021-12-31", "2022-01-01", "2026-12-31", "2027-01-01"]
    window_boundaries = [
        "2022-04-14",
        "2022-04-15",
        "2022-04-16",
        "2024-04-13",
        "2024-04-14",
    ]
    return [
        *(
            point(day, 1.005, filter_id)
            for day in range_boundaries + window_boundaries
            for filter_id in (WIND, HOME_PRICE)
        ),
        point("2024-02-29", -2.675, BASELINE_PRICE, "FR"),
        point(midnight_ms("2023-04-20") + HOUR_MS, 77),
        point(midnight_ms("2023-04-22") - HOUR_MS, 78, fetched="2025-01-01 00:00"),
        point(midnight_ms("2023-04-20") + 1, 5, resolution="hour"),
        point("2023-04-20", 9, region="de"),
        point("2023-04-20", 11, GAS),
        point("2023-04-20", 13, 9999),
        point("2023-04-20", None, region="GA-000001"),
        point("2023-04-20", 1, region="FR"),
        point("2023-04-20", 2, region="FR"),
        point("2023-04-20", 2, region="FR", ingested="2024-01-02"),
        point("2023-04-20", 2, region="FR", resolution="hour"),
        point("2023-04-28", 10, region="FR"),
        point(
            "2023-05-07",
            -4,
            region="FR",
            fetched="2023-05-01 00:00",
            ingested="2026-12-02",
        ),
    ]


def _make_uploads() -> list[tuple]:
    new_row = point("2026-12-31", 5.5, fetched="2026-12-31 12:00:00.000001")
    loaded_row = point("2022-01-01", 1.005)
    loaded_null_row = point("2023-04-20", None, region="GA-000001")
    stale_row = point("2022-04-15", 3, fetched="2022-04-16 12:00")
    non_utc_line = to_json_line(
        loaded_row, fetched_at="2024-01-01T01:00:00+01:00", note="überprüft"
    )
    return [
        make_upload(1, to_json_line(new_row) + "\n"),
        make_upload(
            2,
            f"{to_json_line(new_row)}\r\n \t\r\n{to_json_line(new_row, without='value')}",
        ),
        make_upload(3, "", filter_id=SOLAR),
        make_upload(4, to_json_line(new_row, region="FR"), region="AT"),
        make_upload(
            5, f"{to_json_line(new_row)}\n{to_json_line(new_row)[:40]}", filter_id=LOAD
        ),
        make_upload(
            6,
            f"{ERROR_PAGE}\n\n[1]\n{to_json_line(new_row)} {to_json_line(new_row)}\n",
            day="2026-12-29",
        ),
        make_upload(
            7,
            f"{to_json_line(new_row, value='12')}\n{to_json_line(new_row, ingestion_date='2024-02-31')}\n",
        ),
        make_upload(
            8,
            f"{to_json_line(new_row, without='region')}\n{to_json_line(new_row, fetched_at=None, value=[])}",
        ),
        make_upload(
            9,
            f"{non_utc_line}\n{to_json_line(loaded_null_row)}\n",
            "2021-12-31",
            landed="2026-01-06",
        ),
        make_upload(
            10,
            f"{to_json_line(loaded_row)}\n{to_json_line(stale_row)}\n",
            "2022-01-01",
            until="2022-12-31",
        ),
        make_upload(11, to_json_line(new_row), day="2026-12-28", filter_id="x"),
        (
            12,
            "notes.jsonl",
            new_row.fetched_at,
            to_json_line(new_row, filter_id=HOME_PRICE),
        ),
    ]


def _make_study_settings() -> list[tuple]:
    start_date = date(2022, 1, 1)
    end_date = date(2026, 12, 31)
    return [
        (1, "DE", CUTOFF, start_date, end_date),
        (2, "DE", CUTOFF, start_date, end_date),
        (3, "DE", CUTOFF, end_date, start_date),
        (4, "DE", date(2023, 4, 1), date(2023, 3, 31), date(2023, 4, 20)),
        (5, "DE", date(2023, 1, 1), date(2023, 1, 1), end_date),
        (6, "AT", CUTOFF, start_date, end_date),
        (7, "GA-999999", CUTOFF, start_date, end_date),
    ]


def _make_fetch_tables() -> dict[str, list[tuple]]:
    daily_items = [
        [midnight_ms(day), day.day * 1.5] for day in days(date(2023, 4, 10), 10)
    ]
    cutoff_ms = midnight_ms(CUTOFF)
    malformed_items = [
        None,
        [],
        [cutoff_ms],
        [None, 1.0],
        [cutoff_ms, None],
        [cutoff_ms, -2.0, 9.0],
    ]
    week_start_ms = midnight_ms("2023-04-10")
    hourly_items = [
        [cutoff_ms + offset * HOUR_MS, float(offset)] for offset in range(30)
    ]
    runs = [
        make_fetch_run(1, "2023-04-12", "2023-04-16", filter_id=None),
        make_fetch_run(2, "2023-04-16", "2023-04-12"),
        make_fetch_run(3, None, None, "daily", HOME_PRICE, started="2023-04-15 23:30"),
        make_fetch_run(4, "2023-04-15", "2023-04-15", resolution="hour"),
        make_fetch_run(5, "2023-04-12", "2023-04-16", filter_id=9999),
        make_fetch_run(6, "2023-04-14", "2023-04-18"),
    ]
    index_responses = [
        index(1, ERROR_PAGE, status=503),
        index(
            1,
            [
                YEAR_2023,
                midnight_ms("2021-01-01"),
                YEAR_2023,
                midnight_ms("2024-01-01"),
            ],
        ),
        index(1, None, status=404, filter_id=SOLAR),
        index(1, f'{{"timestamps": [{YEAR_2023}', filter_id=LOAD),
        index(1, '{"other": 1}', filter_id=NUCLEAR),
        index(1, [YEAR_2023], filter_id=LIGNITE),
        index(2, [YEAR_2023]),
        *[index(3, [YEAR_2023], filter_id=HOME_PRICE)] * 2,
        index(
            4,
            [week_start_ms, week_start_ms - 7 * 24 * HOUR_MS, week_start_ms + 1],
            resolution="hour",
        ),
        index(6, [YEAR_2023]),
        index(99, [YEAR_2023]),
    ]
    bucket_responses = [
        make_bucket_response(1, YEAR_2023, daily_items + malformed_items),
        make_bucket_response(1, YEAR_2023, daily_items, filter_id=LOAD),
        make_bucket_response(
            1, YEAR_2023, f'{{"series": [[{cutoff_ms}, 1.0], [', filter_id=LIGNITE
        ),
        make_bucket_response(1, YEAR_2023, daily_items, status=500, filter_id=LIGNITE),
        make_bucket_response(2, YEAR_2023, daily_items),
        *[
            make_bucket_response(
                3,
                YEAR_2023,
                daily_items,
                filter_id=HOME_PRICE,
                fetched="2027-01-01 23:59",
            )
        ]
        * 2,
        make_bucket_response(4, week_start_ms, hourly_items, resolution="hour"),
        make_bucket_response(4, week_start_ms + 1, None, status=404, resolution="hour"),
        make_bucket_response(
            6,
            YEAR_2023,
            [[cutoff_ms, 99.0], [cutoff_ms + 24 * HOUR_MS, None]],
            fetched="2024-02-01 00:00",
        ),
        make_bucket_response(6, YEAR_2023, '{"series": null}'),
        make_bucket_response(99, YEAR_2023, daily_items),
    ]
    return {
        "fetch_runs": runs,
        "index_responses": index_responses,
        "bucket_responses": bucket_responses,
    }

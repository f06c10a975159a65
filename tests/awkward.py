"""Synthetic shop data covering edge cases: ties, boundary values, unusual text and duplicates."""

import csv
import io
from datetime import UTC, datetime, timedelta
from random import Random

from shoptrail.months import Month
from shoptrail.schema import EVENT_FIELDS
from tests.support import event, raw_event

EVENT_TYPES = (
    ["view"] * 8
    + ["cart", "purchase"] * 3
    + ["remove_from_cart", None, "View", "cart ", ""]
)
PRODUCTS = ["123", "0123", "123-r", "", "\uff5e", "\U0001f600"] + [
    f"p{n}" for n in range(24)
]
BRANDS = ["acme", "Acme", "acme ", "café", "cafe\u0301", 'a, "b" & c\\', "", "x" * 600]
CATEGORY_PATHS = [
    "a",
    "a.b",
    "a.b.",
    "a..c",
    ".b",
    "a.b.c.d",
    "a.b.c.d.e",
    "a.b.c.d.f.g",
    "B.b",
    "é.x",
    "z",
]
PRICES = [
    0.0,
    -0.0,
    -1.0,
    -0.015,
    0.005,
    0.1,
    0.2,
    -0.3,
    1.0,
    1.005,
    1.01,
    2.675,
    19.99,
    72075.0,
]
# Gaps at and around the one-minute, half-hour, one-hour and one-week thresholds.
EVENT_GAPS_SECONDS = [
    0,
    0,
    0,
    0.25,
    1,
    5,
    20,
    59.999999,
    60,
    600,
    1800,
    1800.000001,
    3600,
    3600.000001,
]
WEEK = 7 * 86400


def tables(seed: int = 7) -> dict[str, list]:
    rng = Random(seed)
    stored_rows = (
        _generate_traffic(rng, datetime(2019, 11, 1, tzinfo=UTC), days=61)
        + _build_scenario_rows()
    )
    raw_rows = _add_dirty_rows(
        rng, _generate_traffic(rng, datetime(2020, 1, 29, tzinfo=UTC), days=34, step=3)
    )
    mispartitioned_row = raw_event(5, "purchase", user_session="misfiled")
    cleaned_rows = [
        event(**_to_event_kwargs(row))
        for row in stored_rows + stored_rows[:40] + [stored_rows[3]] * 50
    ]
    cleaned_rows.append(
        {**event(**_to_event_kwargs(mispartitioned_row)), "month": 11, "day": 7}
    )
    return {
        "cleaned_events": cleaned_rows,
        "raw_events": raw_rows,
        "corrected_events": _build_corrections(raw_rows),
        "next_year_events": [{**row, "file_year": 2021} for row in raw_rows[::4]],
        "raw_lines": _build_csv_lines(rng, raw_rows),
        "late_events": _build_late_deliveries(rng, stored_rows) + [mispartitioned_row],
        "stored_products": [
            (product, category, rng.choice(BRANDS), rng.choice(PRICES))
            for product in PRODUCTS[:12] + ["withdrawn"]
            for category in ("c1", "c2")
        ]
        + [("p", "c", "b", 10.0)],
    }


def _to_event_kwargs(row: dict) -> dict:
    return {"time": row["event_time"], **{name: row[name] for name in EVENT_FIELDS[1:]}}


def _generate_traffic(
    rng: Random, first_day: datetime, days: int, step: int = 1
) -> list[dict]:
    """Generate two sessions per day, skewed so a third share a session ID and a third a user ID."""
    rows = []
    for index in range(0, 2 * days, step):
        if index // 2 in (10, 40):
            continue
        hour = rng.choice([0, 5, 6, 12, 18, 22, 23])
        event_time = first_day + timedelta(days=index // 2, hours=hour)
        session_id = rng.choice(["busy", f"s{index}", f"s{index}"])
        user_id = rng.choice(["busy", f"u{rng.randrange(12)}", f"v{index}"])
        products = rng.sample(PRODUCTS[:6], 2) + rng.sample(PRODUCTS, 2)
        for _ in range(rng.randint(1, 12)):
            event_time += timedelta(seconds=rng.choice(EVENT_GAPS_SECONDS))
            rows.append(
                raw_event(
                    event_time,
                    rng.choice(EVENT_TYPES),
                    product_id=rng.choice(products),
                    category_id=rng.choice(["c1", "c1", "c1", "c2", ""]),
                    category_code=rng.choice(CATEGORY_PATHS),
                    brand=rng.choice(BRANDS),
                    price=rng.choice(PRICES),
                    user_id=user_id,
                    user_session=session_id,
                )
            )
    return rows


def _build_scenario_rows() -> list[dict]:
    def build_user_events(user_id: str, *events: tuple) -> list[dict]:
        return [
            raw_event(
                offset,
                event_type,
                user_id=user_id,
                user_session=f"{user_id}-{offset // WEEK}",
            )
            for offset, event_type in events
        ]

    rows = build_user_events(
        "just-a-burst", *[(570 + n * 59.999999 / 14, "view") for n in range(15)]
    )
    rows += build_user_events(
        "just-no-burst", *[(570 + n * 60 / 14, "view") for n in range(15)]
    )
    rows += build_user_events(
        "in-time", (0, "view"), (0, "cart"), (WEEK, "purchase"), (WEEK, "view")
    )
    rows += build_user_events(
        "too-slow", (0, "view"), (0, "cart"), (WEEK + 0.000001, "purchase")
    )
    rows += build_user_events(
        "", (0, "view"), (0, "cart"), (0, "purchase"), (1, "cart"), (3601, "purchase")
    )
    for edge in range(30):
        for user in (edge * 7 % 31, (edge + 1) * 7 % 31):
            rows.append(
                raw_event(edge, user_id=f"chain{user}", user_session=f"link{edge}")
            )
    baskets = {"x" * 1300: PRODUCTS[:9], "": PRODUCTS[2:11], "few": PRODUCTS[:3]}
    for session_id, products in baskets.items():
        rows += [
            raw_event(9, "purchase", product_id=product, user_session=session_id)
            for product in products
        ]
    # Outlier timestamps. October's revenue nets to zero, leaving no baseline for November.
    rows += [
        raw_event(datetime(2019, 10, 9, tzinfo=UTC), "purchase", price=p)
        for p in PRICES[5:8]
    ]
    rows.append(
        raw_event(datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC), "cart")
    )
    rows.append(raw_event(datetime(2020, 12, 31, 23, 59, 59, tzinfo=UTC), "purchase"))
    return rows


def _add_dirty_rows(rng: Random, rows: list[dict]) -> list[dict]:
    """Add rows with missing fields, duplicates, near-duplicates and rows in the wrong file."""
    incomplete_rows = [{**rng.choice(rows), field: None} for field in EVENT_FIELDS * 3]
    incomplete_rows += [
        {**row, "brand": None, "category_code": None} for row in incomplete_rows[:9]
    ]
    incomplete_rows += [
        {**rows[0], "event_type": "purchase", "price": price}
        for price in (float("nan"), None)
    ]
    incomplete_rows.append({**rows[1], "product_id": "never-branded", "brand": None})
    base_row = raw_event(datetime(2020, 1, 31, 23, 59, 59, tzinfo=UTC), "purchase")
    near_duplicates = [
        {**base_row, "category_code": f"a.b.c.d.{suffix}"} for suffix in "vwxyz"
    ]
    near_duplicates += [{**base_row, "price": price} for price in (0.0, -0.0)]
    wrong_file_rows = [{**row, "file_month": 3} for row in rows[:8]]
    wrong_file_rows += [{**row, "file_year": 2021} for row in near_duplicates[:2]]
    wrong_file_rows.append({**base_row, "event_time": datetime(2021, 1, 5, tzinfo=UTC)})
    return (
        rows
        + rows[::5]
        + [rows[2]] * 30
        + incomplete_rows * 2
        + near_duplicates * 2
        + wrong_file_rows
    )


def _build_corrections(rows: list[dict]) -> list[dict]:
    """Drop the second half of February, change some prices and give March only an invalid row."""
    february = [row for row in rows if row["file_month"] == 2 and row["event_time"]]
    first_half = [row for row in february if row["event_time"].day < 15]
    return (
        first_half[5:]
        + [{**row, "price": 3.33} for row in first_half[:5]]
        + [{**first_half[0], "file_month": 3}]
    )


def _build_csv_lines(rng: Random, rows: list[dict]) -> list[tuple]:
    header = ",".join(EVENT_FIELDS)
    valid_line = "2020-01-30 08:00:00 UTC,purchase,p,c,a.b,b,12,u,s"
    # Synthetic lines, deliberately malformed for the tests.
    malformed_lines = [
        header,
        header,
        "",
        "# export resumed",
        ",,,,,,,,",
        '"","","","","","","","",""',
        valid_line + ",surplus,cells",
        valid_line + ",",
        valid_line.removesuffix(",s"),
        *[
            valid_line.replace(",12,", f",{price},")
            for price in ("NaN", "free", "1.2.3", "$5", "12.00")
        ],
        *[
            valid_line.replace("01-30 08", time)
            for time in ("13-41 08", "01-30 27", "02-30 08")
        ],
        valid_line.replace(",p,", ", p ,"),
    ]
    lines = [
        ("2020-Jan.csv", line)
        for line in [valid_line.replace(",u,", ",first,"), *malformed_lines]
    ]
    lines += [
        (name, valid_line)
        for name in ("2020-jan.csv", "2020-Jan.csv.bak", "x2020-Jan.csv", "")
    ]
    for row in rows:
        values = [row[name] for name in EVENT_FIELDS]
        if values[0]:
            values[0] = values[0].strftime("%Y-%m-%d %H:%M:%S") + rng.choice(
                ["", " UTC"]
            )
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(values)
        lines.append(
            (Month(row["file_year"], row["file_month"]).file_name, buffer.getvalue())
        )
    return [(line_number, *line) for line_number, line in enumerate(lines)]


def _build_late_deliveries(rng: Random, stored_rows: list[dict]) -> list[dict]:
    existing_rows = stored_rows[:60]
    new_rows = [{**row, "price": 7.77} for row in existing_rows[::2]]
    new_rows += [
        raw_event(datetime(*day, tzinfo=UTC)) for day in ((2019, 11, 11), (1970, 1, 1))
    ]
    delays = [-86400, -0.5, 0, 1.5, WEEK, WEEK + 0.000001, 8 * WEEK]
    return [
        {
            **row,
            "received_at": row["received_at"] + timedelta(seconds=rng.choice(delays)),
        }
        for row in _add_dirty_rows(rng, existing_rows + new_rows)
    ]

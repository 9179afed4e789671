"""Synthetic exports for a small retail chain, with every kind of data quality issue at exaggerated rates.

All names and corrupted values are made up for the tests. The generated rows are deterministic.
"""

import datetime as dt
import random

# Distinct names whose truncated hashes collide: one pair for store ids, one for cashier and product keys.
COLLIDING_STORES = ("Depot 47636", "Depot 100785")
COLLIDING_IDS = ("Id-117532", "Id-839685")

_STORES = ["Mill"] * 6 + [
    "o'dell east-gate",
    "Côte 3rd",
    "Far Isle",
    "Bad Zone",
    *COLLIDING_STORES,
    None,
    "\u2003",
]
_ZONES = {
    "o'dell east-gate": "America/Los_Angeles",
    "côte 3rd": "America/St_Johns",
    "far isle": "Pacific/Kiritimati",
    "bad zone": "Moon/Tranquility",
    COLLIDING_STORES[0].lower(): "America/Chicago",
}
_CASHIERS = ["emp-1", "emp-2", "emp-3", "007", "a1b2", *COLLIDING_IDS, None]
_PRODUCTS = (
    ["sku-1"] * 6
    + [f"sku-{number}" for number in range(2, 14)]
    + [*COLLIDING_IDS, None]
)
_CATEGORIES = ["Drinks", "pre-rolls", "Seeds & Starts", "Éclairs", "Zest", None]
_EDGE_CASE_NUMBERS = [
    *(None, "", "$18.50", "1,204.75", "NaN", "-Infinity", "1e999"),
    *(
        "+9.00",
        ".75",
        "5.",
        "1.5e1",
        "-0",
        "0",
        "2.5",
        "3.5",
        "-3.9",
        "1.005",
        "3000000000",
    ),
    *("0x10", "1d", "٣"),
]
_EDGE_CASE_TIMESTAMPS = [
    *(None, " ", "pending", "2026-02-30", "2026-03-01T24:00", "13/01/2026"),
    *("1969-12-31T23:59:30Z", "1970-01-01"),
    *(
        "2025-11-02T05:30:00Z",
        "2025-11-02T06:30:00Z",
        "2026-03-08t06:59:59.999999z",
        "03/08/2026 02:30-05:00",
    ),
]
_TIME_FORMATS = [
    "%Y-%m-%dT%H:%M:%SZ",
    "%Y-%m-%d %H:%M:%S.%f",
    "%Y-%m-%dT%H:%M:%S-03:30",
    "%m/%d/%Y %H:%M",
    "%Y-%m-%d",
]

_FIRST_DAY = dt.datetime(2026, 2, 1)
_NUM_DAYS = 42
_NUM_TICKETS = 900


class _PosDataGenerator:
    def __init__(self):
        self.random = random.Random(7)
        self.row_no = 0

    def sometimes(self, probability: float) -> bool:
        return self.random.random() < probability

    def text(self, *values: str | None) -> str | None:
        value = self.random.choice(values)
        convert_case = self.random.choice([str, str, str.upper, str.lower])
        return value and self.random.choice(["", "", " ", "\t"]) + convert_case(
            value
        ) + self.random.choice(["", "", "\xa0"])

    def number(self, value: float) -> str | None:
        return (
            self.text(*_EDGE_CASE_NUMBERS)
            if self.sometimes(0.08)
            else self.text(f"{value:.2f}")
        )

    def flag(self, probability: float) -> str | None:
        spellings = (
            ("true", "T", "yes", "y", "1")
            if self.sometimes(probability)
            else ("false", "0", "n", "?", None)
        )
        return self.text(*spellings)

    def origin(self, ticket: int) -> dict:
        """Generate ingestion metadata. Exports land at noon, exactly the morning report cutoff, with out-of-order ids."""
        self.row_no += 1
        day = ticket % _NUM_DAYS + self.random.choice([1, 1, 1, 2, 9, 35])
        export_id = (day * 37) % 101 * 2 + self.random.randrange(2)
        return {
            "export_id": export_id,
            "row_no": self.row_no,
            "landed_at": _FIRST_DAY + dt.timedelta(day, hours=12),
        }

    def sale(self, ticket: int) -> dict:
        day = (
            self.random.randrange(_NUM_DAYS)
            if self.sometimes(0.05)
            else ticket % _NUM_DAYS
        )
        timestamp = _FIRST_DAY + dt.timedelta(
            day, hours=ticket * 5 % 23, seconds=self.random.uniform(0, 100)
        )
        subtotal = 5 + ticket % 90
        discount = self.random.choice([0, 0, 0, 2.5, 200, -1])
        store = _STORES[ticket // 3 % len(_STORES)]
        cashier = self.random.choice(_CASHIERS)
        return {
            "sale_id": (
                self.text(None, " ")
                if self.sometimes(0.02)
                else self.text(f"tk-{ticket:04}x")
            ),
            "ts": (
                self.text(*_EDGE_CASE_TIMESTAMPS)
                if self.sometimes(0.06)
                else self.text(*map(timestamp.strftime, _TIME_FORMATS))
            ),
            "location_name": (
                self.text(*_STORES) if self.sometimes(0.1) else self.text(store)
            ),
            "order_type": self.text(
                "In-Store", "In-Store", "order ahead", "Kiosk", None
            ),
            "subtotal": self.number(subtotal),
            "discount_amount": self.number(discount),
            "tax_amount": self.number(1.25),
            "total": self.number(
                subtotal - discount + self.random.choice([1.25, 1.25, 1.26, 1.27])
            ),
            "number_of_items": self.number(ticket % 4),
            "staff_id": self.text(cashier),
            "voided": self.flag(
                0.9 if day in (11, 38) else 0.4 if cashier == "007" else 0.04
            ),
            "refunded": self.flag(0.1),
            "tender": self.text("cash", "Debit", "unknown", None),
            "customer_type": self.text("adult-use", "Medical", "Caregiver", None),
            "promo_code": self.text("spring10", "2for1", "vip") if discount else None,
            "tax_excise": self.number(0.5),
            "tax_local": self.number(0.25),
            "tax_state": self.text("0.5", None),
            **self.origin(ticket),
        }

    def line(self, line_no: int, ticket: int) -> dict:
        product = self.random.choice(_PRODUCTS)
        product_index = _PRODUCTS.index(product)
        product_name = f"piña {(product_index + self.sometimes(0.1 * (product_index % 3))) // 2} 3.5g"
        return {
            "line_item_id": (
                self.text(None, "")
                if self.sometimes(0.02)
                else self.text(f"ln-{line_no}")
            ),
            "sale_id": (
                self.text(None, "nobody")
                if self.sometimes(0.03)
                else self.text(f"tk-{ticket:04}x")
            ),
            "product_id": self.text(product),
            "product_name": (
                self.text(None, " ") if self.sometimes(0.1) else self.text(product_name)
            ),
            "category": (
                self.text(*_CATEGORIES)
                if self.sometimes(0.1)
                else self.text(_CATEGORIES[product_index % 5])
            ),
            "quantity": self.number(line_no % 3),
            "unit_price": self.number(product_index),
            "total": self.number(product_index * (line_no % 3) - 2),
            "discount": self.number(self.random.choice([0, 0, 1.25])),
            "unit_cost": self.number(product_index / 3) if product_index % 4 else None,
            **self.origin(ticket),
        }

    def pull(self, pull_id: int) -> dict:
        run_id = pull_id // 4
        return {
            "pull_id": pull_id,
            "run_id": run_id,
            "store_name": self.text(["MILL", "FAR ISLE", " "][pull_id % 3]),
            "endpoint": ["sales", "line_items"][pull_id % 2],
            "pulled_at": _FIRST_DAY
            + dt.timedelta(15 * run_id, seconds=self.random.choice([0, 0, 0.5, 90])),
            "http_status": (
                self.random.choice([500, None]) if self.sometimes(0.08) else 200
            ),
        }

    def review(self, review_id: int) -> dict:
        return {
            "review_id": review_id,
            "location_name": self.text(*filter(None, _STORES)),
            "business_date": (
                _FIRST_DAY + dt.timedelta(self.random.randrange(_NUM_DAYS + 3))
            ).date(),
            "confirmed": self.random.choice([True, False, False, None]),
            "reviewed_at": _FIRST_DAY + dt.timedelta(60 + review_id % 2),
        }


def _build_filters() -> list[dict]:
    dates = [dt.date(2026, 3, day) for day in (1, 8, 14)]
    filters = [
        {},
        {
            "start_date": dates[1],
            "end_date": dates[2],
            "locations": [],
            "categories": [],
        },
        {
            "start_date": dates[0],
            "end_date": dates[2],
            "locations": ["Mill", "Mill", None],
            "dayparts": ["noon-5"] * 2,
        },
        {"start_date": dates[1], "categories": ["Drinks", "Pre-Rolls", None, "Drinks"]},
        {"end_date": dates[0], "order_types": ["Kiosk"], "staff": ["Emp-1", "007"]},
        {
            "start_date": dates[0],
            "end_date": dates[1],
            "staff": ["A1B2"],
            "categories": ["Éclairs", "Zest"],
        },
        {"start_date": dates[2], "end_date": dates[0]},
        {"locations": ["MILL"]},
        {"categories": [None]},
        {"dayparts": [None]},
    ]
    return [
        {"filter_id": filter_id, **criteria}
        for filter_id, criteria in enumerate(filters)
    ]


def generate_raw_tables() -> dict[str, list[dict]]:
    """Generate skewed raw tables, keyed by name. One ticket is resent hundreds of times; another has a third of the lines."""
    generator = _PosDataGenerator()
    sales = [
        generator.sale(generator.random.randrange(_NUM_TICKETS)) for _ in range(1500)
    ] + [generator.sale(3) for _ in range(700)]
    lines = [generator.line(line_no, line_no % _NUM_TICKETS) for line_no in range(1600)]
    lines += [
        generator.line(
            generator.random.randrange(1600), generator.random.randrange(_NUM_TICKETS)
        )
        for _ in range(400)
    ]
    lines += [generator.line(line_no, 41) for line_no in range(2000, 3000)]
    return {
        "sale_exports": sales + sales[:200] + sales[:1] * 300,
        "line_item_exports": lines + lines[:200],
        "store_pulls": [generator.pull(pull_id) for pull_id in range(80)],
        "spike_reviews": [generator.review(review_id) for review_id in range(300)],
        "store_zones": [
            {"location_key": store, "tz": timezone}
            for store, timezone in _ZONES.items()
        ],
        "saved_filters": _build_filters(),
    }

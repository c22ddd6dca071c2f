"""Generate a small shop dataset with data as dirty as the landing zone allows.

All names, addresses and malformed strings are synthetic. Values are drawn from small pools so that
ties and boundary values are common, and each foreign key is skewed: one hot key holds a third of the rows.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

# The first timestamp falls in the North American daylight saving time gap.
_BASE_TIMES = [
    datetime(2024, 3, 10, 2),
    datetime(2023, 12, 31, 22),
    datetime(2024, 9, 30, 23),
    datetime(2024, 12, 29, 12),
]
_LOAD_TIMES = [
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 9, 1),
    datetime(2024, 10, 1, 12),
    datetime(2024, 12, 31, 6),
]
_MALFORMED_TIMESTAMPS = [
    None,
    "",
    " ",
    "n/a",
    "2024-02-30",
    "2024-1-5",
    " 2024-01-05",
    "2024-01-05\n",
    "2024-01-05 25:00:00",
]
_EVENT_TYPES = [
    "page_view",
    "add_to_cart",
    "checkout_started",
    "purchase",
    "wishlist_add",
    "search",
    "email_open",
]
_CAMPAIGNS = ["email", "EMAIL", "social", "spring_sale"]


class _ShopDataGenerator(random.Random):
    def pick(self, *options):
        return self.choice(options)

    def or_null(self, value):
        return None if self.random() < 0.1 else value

    def key(self, parent_count: int) -> int | None:
        """Return a foreign key that may be hot, regular, negative, orphaned or null."""
        return (
            1
            if self.random() < 1 / 3
            else self.or_null(self.randint(-2, parent_count + 2))
        )

    def text(self, *words: str) -> str | None:
        word = self.choice(words)
        dirty_value = self.pick(
            f" {word.upper()} ", word.title(), f"{word}\t", "", "  ", None
        )
        return word if self.random() < 0.75 else dirty_value

    def cents(self) -> int | None:
        return self.pick(
            None, 0, -150, 1, 5000, 5100, 5101, 10000, 20000, self.randint(1, 50000)
        )

    def loaded_at(self) -> datetime | None:
        return self.or_null(self.choice(_LOAD_TIMES))

    def day(self, before: datetime = datetime(2025, 1, 3)) -> datetime:
        return before - timedelta(
            days=self.pick(
                self.randint(1, 40), self.randint(1, 130), self.randint(1, 500)
            )
        )

    def date_text(self, day: datetime, *formats: str) -> str | None:
        formatted = day.strftime(self.pick("%Y-%m-%d", *formats))
        return self.choice(_MALFORMED_TIMESTAMPS) if self.random() < 0.1 else formatted

    def time_text(self, base_time: datetime | None = None) -> str | None:
        offset = timedelta(
            minutes=30 * self.randint(0, 8),
            microseconds=self.pick(0, 0, 0, 1, 59_999_999),
        )
        timestamp = (
            (base_time or self.choice(_BASE_TIMES))
            + offset
            - timedelta(days=self.pick(0, 0, 0, 7))
        )
        formatted = timestamp.isoformat(self.pick(" ", "T")) + self.pick("", "Z")
        return (
            self.choice([*_MALFORMED_TIMESTAMPS, timestamp.date().isoformat()])
            if self.random() < 0.1
            else formatted
        )

    def browser(self) -> str | None:
        return self.pick(
            None, "", "anon-hot", *(f"anon-{self.randint(1, 300)}" for _ in range(3))
        )

    def customer(self, customer_id: int) -> dict:
        return {
            "id": customer_id,
            "first_name": self.text("Åsa", "Noor"),
            "last_name": self.text("Quill", "O'Hare"),
            "email": self.text(f"user{self.randint(1, 60)}@example.com"),
            "phone": self.text(f"555-01{self.randint(10, 70)}"),
            "country_code": self.text("XA", "xb", "XC", "ZZ"),
            "city": self.text(
                "st.ann's-on-sea", "östra  vik", "a=b`c/d_e", "new- town"
            ),
            "signup_date": self.date_text(self.day()),
            "account_status": self.text("active", "churned", "suspended", "frozen"),
            "referral_code": self.text("REF1"),
            "_loaded_at": self.loaded_at(),
        }

    def extracts(self, customer: dict) -> list[dict]:
        rows = []
        for extracted_at in [datetime(2023, 6, 1), datetime(2024, 1, 1), *_LOAD_TIMES]:
            column = self.pick(
                "account_status", "account_status", "city", "email", "last_name", "id"
            )
            customer = customer | {column: self.customer(customer["id"])[column]}
            rows += [customer | {"extracted_at": extracted_at}] * self.pick(
                0, 1, 1, 1, 1, 2
            )
        return rows

    def product(self, product_id: int) -> dict:
        return {
            "id": product_id,
            "name": self.text("Lamp", "Kettle"),
            "category": self.text("home & garden", "toys"),
            "subcategory": self.text("in/out", "misc"),
            "sku": self.text(f"sku-{self.randint(1, 50)}"),
            "cost_cents": self.cents(),
            "price_cents": self.cents(),
            "is_active": self.text("true", "false", "1"),
            "created_at": self.date_text(self.day()),
            "_loaded_at": self.loaded_at(),
        }

    def order(self, order_id: int) -> dict:
        loaded_at = self.loaded_at()
        order_date = self.day(loaded_at or _LOAD_TIMES[-1])
        return {
            "id": order_id,
            "customer_id": self.key(40),
            "order_date": self.date_text(
                order_date, "%d-%m-%Y", "%m/%d/%Y", "%Y/%m/%d"
            ),
            "created_at": self.time_text(),
            "updated_at": self.time_text(
                order_date + timedelta(days=self.randint(0, 9))
            ),
            "status": self.text(
                *["delivered"] * 9,
                "pending",
                "placed",
                "shipped",
                "returned",
                "cancelled",
                "lost",
            ),
            "shipping_address": self.text("1 Elm Row"),
            "billing_address": self.text("2 Oak\nLane"),
            "coupon_code": self.text("SAVE10", "save10", "", ""),
            **{
                f"{prefix}_cents": self.cents()
                for prefix in ("subtotal", "discount", "tax", "total")
            },
            "_loaded_at": loaded_at,
        }

    def line(self, order_item_id: int) -> dict:
        return {
            "id": order_item_id,
            "order_id": self.key(200),
            "product_id": self.pick(
                self.key(50), self.randint(1, 6), self.randint(1, 50)
            ),
            "quantity": self.pick(None, 0, -1, 1, 1, 2, 7),
            "unit_price_cents": self.cents(),
            "discount_cents": self.pick(0, 0, self.cents()),
            "_loaded_at": self.loaded_at(),
        }

    def payment(self, payment_id: int) -> dict:
        return {
            "id": payment_id,
            "order_id": self.key(200),
            "payment_method": self.text(
                "credit_card", "paypal", "upi", "bank_transfer", "shells"
            ),
            "status": self.text(
                *["success"] * 7, "failed", "failed", "pending", "refunded", "disputed"
            ),
            "currency": self.text("usd"),
            "amount_cents": self.cents(),
            "processed_at": self.time_text(),
            "gateway_ref": self.text(f"txn-{self.randint(1, 400)}"),
            "_loaded_at": self.loaded_at(),
        }

    def session(self, session_id: int) -> dict:
        return {
            "id": session_id,
            "anonymous_id": self.browser(),
            "customer_id": self.pick(None, self.key(400)),
            "session_start": self.time_text(),
            "session_end": self.time_text(),
            "channel": self.text(
                "organic", "paid_search", "email", "social", "direct", "radio"
            ),
            **{
                column: self.text("a", "b")
                for column in (
                    "utm_source",
                    "utm_medium",
                    "utm_campaign",
                    "landing_page",
                )
            },
            "device_type": self.text("mobile", "desktop", "tablet"),
            "country_code": self.text("xa", "XB"),
            "converted": self.text("true", "false", "false", "yes"),
            "order_id": self.pick(None, self.key(200)),
            "_loaded_at": self.loaded_at(),
        }

    def review(self, review_id: int) -> dict:
        return {
            "id": review_id,
            "product_id": self.key(50),
            "customer_id": self.key(40),
            "order_id": self.key(200),
            "rating": self.pick(None, 0, 1, 2, 3, 4, 5, 5, 6),
            "review_text": self.text(
                "great 👍", "not great", "so so\nreally", "très bien " * 500
            ),
            "submitted_at": self.date_text(self.day()),
            "is_verified": self.text("true", "false"),
            "_loaded_at": self.loaded_at(),
        }

    def event(self, event_number: int) -> dict:
        properties = json.dumps(
            {"device": self.text("mobile", "desktop"), "country": self.text("xa", "XB")}
        )
        invalid_properties = self.pick(
            properties[:-1],
            f"[{properties}]",
            properties + " x",
            properties.replace('"', "'"),
            "null",
            "",
        )
        return {
            "event_id": f"ev-{event_number}",
            "event_type": self.text(*_EVENT_TYPES[:4], *_EVENT_TYPES),
            "customer_id": self.pick(None, self.key(40)),
            "anonymous_id": self.browser(),
            "session_id": self.text(
                "s-1", f"s-{self.randint(1, 25)}", f"s-{self.randint(1, 25)}"
            ),
            "occurred_at": self.time_text(),
            "properties": self.pick(
                properties,
                properties,
                '{"Device": "tv", "x": {"country": "xc"}}',
                invalid_properties,
            ),
            "page_url": self.text("/", "/offers"),
            "product_id": self.key(50),
            "campaign_id": self.text(*_CAMPAIGNS),
            "email_subject": self.text("Hello"),
            "revenue_cents": self.cents(),
            "_batch_id": self.pick("batch-a", "batch-b"),
            "_source_cursor": self.pick("0", "100"),
            "_fetched_at": self.loaded_at(),
        }

    def sent_event(self) -> dict:
        event = self.event(self.randint(380, 480))
        id_fields = {
            key: event[key]
            for key in ("event_id", "customer_id", "anonymous_id", "session_id")
        }
        required_fields = {
            key: event[key] or "" for key in ("event_type", "occurred_at")
        }
        promoted_keys = (
            "page_url",
            "product_id",
            "campaign_id",
            "email_subject",
            "revenue_cents",
        )
        properties = {key: event[key] for key in promoted_keys} | {
            "tags": ["é", {"deep": 1.5}]
        }
        return (
            id_fields
            | required_fields
            | self.pick({}, {"properties": None}, *[{"properties": properties}] * 4)
        )

    def page(self, page_id: int) -> dict:
        events = [self.sent_event() for _ in range(self.randint(0, 4))]
        meta = {
            "next_cursor": self.pick(None, str(page_id)),
            "has_more": self.pick(True, False, None, "true"),
        }
        valid_body = json.dumps(
            {"data": events + events[:1], "meta": meta},
            ensure_ascii=self.pick(True, False),
        )
        edge_case_body = self.pick(
            *(
                None,
                "",
                valid_body[:-1],
                valid_body + valid_body,
                f"[{valid_body}]",
                "<html>Try later</html>",
                "{}",
                '{"data": null}',
            ),
            *(
                '{"data": {}}',
                '{"data": [null]}',
                '{"data": [{"event_id": "e"}]}',
                '{"data": [], "meta": 7}',
            ),
        )
        run_number = self.randint(1, 30)
        return {
            "page_id": page_id,
            "source_name": self.pick("web", "web", "app", f"feed-{self.randint(1, 4)}"),
            "batch_id": f"run-{run_number}",
            "run_started_at": _BASE_TIMES[run_number % 4]
            + timedelta(hours=run_number % 3, microseconds=self.pick(0, 700_000)),
            "request_cursor": self.pick(None, "", "100"),
            "fetched_at": self.choice(_LOAD_TIMES),
            "body": edge_case_body if self.random() < 0.3 else valid_body,
        }

    def with_reloads(self, make_row, count: int) -> list[dict]:
        """Generate rows plus duplicates with some columns changed, heavily skewed towards the first key."""
        rows = [make_row(row_id) for row_id in range(count)]
        for row_id in [0] * (count // 2) + self.choices(range(count), k=count // 2):
            changes = self.sample(
                sorted(make_row(row_id).items()), self.pick(0, 1, 2, 5)
            )
            rows.append(rows[row_id] | dict(changes))
        return rows


def generate_messy_rows(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for every raw table, in random order."""
    generator = _ShopDataGenerator(seed)
    customers = [generator.customer(i) for i in range(-1, 40)]
    tables = {
        "raw_customers": customers,
        "raw_customer_extracts": [
            row for customer in customers for row in generator.extracts(customer)
        ],
        "raw_products": [generator.product(i) for i in range(50)],
        "raw_orders": generator.with_reloads(generator.order, 200),
        "raw_order_items": generator.with_reloads(generator.line, 900),
        "raw_payments": [generator.payment(i) for i in range(600)],
        "raw_sessions": [generator.session(i) for i in range(400)],
        "raw_reviews": [generator.review(i) for i in range(150)],
        "raw_marketing_events": generator.with_reloads(generator.event, 400),
        "raw_event_pages": [generator.page(i) for i in range(120)],
        "country_codes": [
            {
                "country_code": "XA",
                "country_name": 'Isle of "Ä", The',
                "region": " North ",
                "sub_region": "",
            },
            {
                "country_code": "XB",
                "country_name": "Two\nLines \\ Land",
                "region": "South",
            },
            {"country_code": "XC"},
        ],
        "tax_rates": [
            {
                "country_code": "XA",
                "tax_rate_pct": Decimal("7.25"),
                "applies_to_digital_goods": True,
            },
            {"country_code": "XB", "tax_rate_pct": Decimal("0.00"), "tax_name": "None"},
            {"country_code": "ZZ", "tax_rate_pct": Decimal("20.00")},
        ],
    }
    for rows in tables.values():
        generator.shuffle(rows)
    return tables

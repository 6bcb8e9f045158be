"""Synthetic edge-case tables for the tests.

Values are drawn from small pools to produce conflicting IDs, duplicate rows, tied amounts and dates on
or next to every boundary. The raw tables contain no malformed values.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

from tests.rows import change, read_rows, write_tables

EDGE_CASE_DATES = (
    *(
        "2025-01-31",
        "2025-02-28",
        "2025-03-01",
        "2025-06-30",
        "2025-07-01",
        "2025-07-28",
        "2025-12-31",
        "2026-01-01",
    ),
    *(
        "2026-01-31",
        "2026-02-01",
        "2026-02-28",
        "2026-03-28",
        "2026-04-28",
        "2026-04-29",
        "2026-04-30",
        "2026-05-01",
    ),
    *(
        "2026-06-30",
        "2026-07-01",
        "2026-07-27",
        "2026-07-28",
        "2026-07-29",
        "2026-08-01",
        "2026-09-28",
        "2026-09-29",
    ),
)
SNAPSHOT_DAYS = [date(2026, month, 28) for month in range(2, 8)]
MALFORMED_VALUES = (
    "2026-02-30",
    "2026-2-3",
    "0000-01-01",
    "1e3",
    "12,50",
    ".5",
    "99999999999",
    "n/a",
)


class EdgeCaseRowGenerator:
    def __init__(self, seed: int) -> None:
        self.random = Random(seed)

    def pick(self, *common_values, odd=()):
        """Return a common value or, occasionally, an ``odd`` value, null, blank, or a padded or uppercase variant."""
        value = self.random.choice(common_values)
        if self.random.random() < 0.85:
            return value
        return self.random.choice(
            [*odd, None, "", "  ", value and f" {value} ", value and value.upper()]
        )

    def key(self, prefix: str, cardinality: int) -> str | None:
        """Return a foreign key drawn from ``cardinality`` IDs, heavily skewed toward the first."""
        return self.pick(
            f"{prefix}0",
            *(f"{prefix}{self.random.randrange(cardinality)}" for _ in range(3)),
        )

    def customer(self, index: int) -> dict:
        return {
            "customer_id": self.pick(f"c{index}", odd=["c1", "é"]),
            "customer_name": self.pick(
                "Ann", "ann", "Åke", "åke", 'Bo, "Jr"\n\\', f"N{index}", f"M{index}"
            ),
            "email": self.pick(
                f"u{index}@x.example",
                f"v{index // 2}@x.example",
                odd=["a@b", "a b@c.d", "a@b.c\n"],
            ),
            "country": self.pick("DE", "SE", "fr", odd=["??", "DEU", "all"]),
            "created_at": self.pick(*EDGE_CASE_DATES),
        }

    def subscription(self, index: int) -> dict:
        return {
            "subscription_id": self.pick(f"s{index}", odd=["s1", "s2", "s3"]),
            "customer_id": self.key("c", 45),
            "plan_name": self.pick(
                "starter", "growth", "scale", odd=["legacy", "scale\t"]
            ),
            "monthly_price": self.pick(
                "29", "99.0", "299.005", odd=["0", "-1", "0.004", "+7"]
            ),
            "start_date": self.pick(*EDGE_CASE_DATES),
            "end_date": self.pick(*EDGE_CASE_DATES, *[None] * 8),
            "status": self.pick(
                "active", "paused", "cancelled", "cancelled", odd=["trial"]
            ),
        }

    def invoice(self, index: int) -> dict:
        return {
            "invoice_id": self.pick(f"i{index}", odd=["i1", "i2"]),
            "subscription_id": self.key("s", 130),
            "invoice_date": self.pick(*EDGE_CASE_DATES, odd=["2023-11-30"]),
            "amount": self.pick(
                "29",
                "29.00",
                "99",
                "5",
                "15",
                "0.01",
                "1.005",
                odd=["0.004", "-29", "0", "290000"],
            ),
            "currency": self.pick(
                "EUR", "EUR", "SEK", odd=["sek", "NOK", "USD", "GBP"]
            ),
            "status": self.pick(
                "paid", "paid", "paid", "failed", "failed", "open", odd=["void"]
            ),
        }

    def change(self, index: int) -> dict:
        hour = self.random.randrange(0, 1500, 6) + self.random.choice([0, 0, 1e-6])
        delay = self.random.choice([0, 0, 0, 1, 100, 168, 168.001, 240, -500])
        op = self.random.choice(
            ["insert", "insert", "update", "update", "update", "delete", "UPDATE"]
        )
        return change(index, op, hour, delay, **self.invoice(self.random.randrange(60)))

    def rate(self, _: int) -> dict:
        rate_date = date.fromisoformat(self.random.choice(EDGE_CASE_DATES))
        return {
            "rate_date": rate_date,
            "currency": self.random.choice(["SEK", "GBP", "EUR", "gbp", ""]),
            "eur_rate": self.random.choice(
                [None, *map(Decimal, ["0", "-1", "0.087", "0.5", "1.23456789"])]
            ),
            "published_at": datetime(2026, 1, 1)
            + timedelta(days=self.random.randrange(3)),
        }

    def table(self, make_row, num_rows: int) -> list[dict]:
        """Generate ``num_rows`` rows plus 10% duplicates."""
        rows = [make_row(index) for index in range(num_rows)]
        return rows + self.random.choices(rows, k=num_rows // 10)

    def snapshots(
        self,
        make_row,
        num_rows: int,
        typed_columns: list[str],
        snapshot_dates: list[date],
    ) -> list[dict]:
        """Generate table snapshots in which rows are updated, deleted, reinserted and corrupted."""
        rows = self.table(make_row, num_rows)
        snapshot_rows = []
        for snapshot_date in snapshot_dates:
            for index in self.random.sample(range(num_rows), num_rows // 5):
                rows[index] = make_row(index)
            for row in self.random.sample(rows, len(rows) * 9 // 10):
                malformed_field = {
                    self.random.choice(typed_columns): self.random.choice(
                        MALFORMED_VALUES
                    )
                }
                snapshot_rows.append(
                    {
                        **row,
                        **(malformed_field if self.random.random() < 0.05 else {}),
                        "snapshot_date": snapshot_date,
                    }
                )
        return snapshot_rows


def write_edge_case_tables(
    folder: Path, seed: int, size: float = 1, added_to: Path | None = None
) -> str:
    """Write all tables, including any existing rows from the ``added_to`` folder. ``size=0`` generates no rows."""
    generator = EdgeCaseRowGenerator(seed)
    num_customers = int(40 * size)
    num_subscriptions = int(120 * size)
    num_invoices = int(900 * size)
    tables = {
        "raw_customers": generator.table(generator.customer, num_customers),
        "raw_subscriptions": generator.table(generator.subscription, num_subscriptions),
        "raw_invoices": generator.table(generator.invoice, num_invoices),
        "invoice_changes": generator.table(generator.change, num_invoices),
        "fx_rates": generator.table(generator.rate, num_subscriptions),
        "customer_snapshots": generator.snapshots(
            generator.customer, num_customers, ["created_at"], SNAPSHOT_DAYS
        ),
        "subscription_snapshots": generator.snapshots(
            generator.subscription,
            num_subscriptions,
            ["monthly_price", "start_date"],
            SNAPSHOT_DAYS,
        ),
        "invoice_snapshots": generator.snapshots(
            generator.invoice,
            num_invoices // 3,
            ["invoice_date", "amount"],
            [day for day in SNAPSHOT_DAYS if day.month != 5],
        ),
    }
    if added_to:
        tables = {
            name: read_rows(added_to, name) + new_rows
            for name, new_rows in tables.items()
        }
    return write_tables(folder, **tables)

"""Schemas for the billing system's source tables."""

DATE = "date"
PRICE = "decimal(10,2)"
AMOUNT = "decimal(12,2)"
MONEY = "decimal(18,2)"
RATE = "decimal(18,8)"

# Columns of the three exports in file order. All are strings, and the first is the record ID.
CUSTOMER_COLUMNS = ("customer_id", "customer_name", "email", "country", "created_at")
SUBSCRIPTION_COLUMNS = (
    "subscription_id",
    "customer_id",
    "plan_name",
    "monthly_price",
    "start_date",
    "end_date",
    "status",
)
INVOICE_COLUMNS = (
    "invoice_id",
    "subscription_id",
    "invoice_date",
    "amount",
    "currency",
    "status",
)
RAW_COLUMNS = {
    "raw_customers": CUSTOMER_COLUMNS,
    "raw_subscriptions": SUBSCRIPTION_COLUMNS,
    "raw_invoices": INVOICE_COLUMNS,
}

# Target types for the raw string columns that hold dates or numbers.
RAW_TYPES = {
    "raw_customers": {"created_at": DATE},
    "raw_subscriptions": {"monthly_price": PRICE, "start_date": DATE, "end_date": DATE},
    "raw_invoices": {"invoice_date": DATE, "amount": AMOUNT},
}

# Maps each raw table to the table that holds its dated full snapshots.
SNAPSHOT_TABLES = {
    "raw_customers": "customer_snapshots",
    "raw_subscriptions": "subscription_snapshots",
    "raw_invoices": "invoice_snapshots",
}


def string_schema(columns: tuple[str, ...]) -> str:
    """Return a DDL schema with every column typed as string."""
    return ", ".join(f"{column} string" for column in columns)


SCHEMAS = {
    **{table: string_schema(columns) for table, columns in RAW_COLUMNS.items()},
    **{
        snapshot_table: f"{string_schema(RAW_COLUMNS[table])}, snapshot_date date"
        for table, snapshot_table in SNAPSHOT_TABLES.items()
    },
    "invoice_changes": (
        "change_id bigint, op string, changed_at timestamp_ntz, received_at timestamp_ntz, "
        + string_schema(INVOICE_COLUMNS)
    ),
    "fx_rates": f"rate_date date, currency string, eur_rate {RATE}, published_at timestamp_ntz",
}

"""Small report stores built in the tests.

All values are made up for the tests; they only mimic the shape of real
sales reports.
"""

from __future__ import annotations

import datetime as dt

from salesledger.layouts import BY_NAME, COLUMN_NAMES

# Defaults for fields a test does not set (made-up values).
DEFAULTS = {
    "provider": "STORE",
    "provider_country": "US",
    "sku": "sku.1",
    "developer": "Dev Co",
    "title": "App",
    "version": "1.0",
    "product_types": "IA1",
    "units": "1",
    "developer_proceeds": "0",
    "begin_date": "09/13/2016",
    "end_date": "09/13/2016",
    "customer_currency": "USD",
    "country_code": "US",
    "country_proceeds": "USD",
    "apple_id": "1000",
    "customer_price": "0",
    "promo_code": "",
    "parent_id": "",
    "subscription": "",
    "period": "",
    "category": "Games",
    "cmb": "",
    "device": "iPhone",
    "supported_platforms": "ios",
    "proceeds_reason": "",
    "preserved_pricing": "",
    "client": "",
}


def line(layout: str, **fields: str) -> str:
    n = BY_NAME[layout].n_fields
    values = {**DEFAULTS, **fields}
    return "\t".join(values[c] for c in COLUMN_NAMES[:n])


def header(layout: str) -> str:
    return "\t".join(COLUMN_NAMES[: BY_NAME[layout].n_fields])


def archive_path(layout: str, day: dt.date, vendor: str = "1") -> str:
    prefix = BY_NAME[layout].prefix
    if layout == "v1":
        return f"{prefix}S_D_{vendor}_{day:%Y%m%d}.txt.gz"
    return f"{prefix}{day:%Y%m%d}/S_D_{vendor}_{day:%Y-%m-%d}.txt.gz"


def report_rows(path: str, layout: str, lines: list[str]) -> list[tuple]:
    """(file_path, line_no, line) rows of one report file, header first."""
    return [(path, 1, header(layout))] + [(path, i + 2, text) for i, text in enumerate(lines)]


LINES_SCHEMA = "file_path string, line_no int, line string"
FILES_SCHEMA = "file_path string, size_bytes bigint, modified_at timestamp_ntz"
RATES_SCHEMA = "currency string, timestamp bigint, rate double"
ACCOUNTS_SCHEMA = (
    "vendor_id bigint, vendor_number string, account_name string, opened_on date, closed_on date"
)

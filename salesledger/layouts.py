"""The four generations of the daily sales report and where each is filed.

A report is a gzipped, tab-separated text file with one header line. Its
fields are bound by position; each newer layout only appends columns to the
one before. A file's layout is decided by the prefix it is filed under, never
by its content. Inbox deliveries take the layout whose date range holds the
report day in their file name.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Report columns in file order: (name, kind, declared width in bytes).
# kind is "text" (varchar of that width), "int" or "money" (decimal).
REPORT_COLUMNS: tuple[tuple[str, str, int | None], ...] = (
    ("provider", "text", 10),
    ("provider_country", "text", 5),
    ("sku", "text", 100),
    ("developer", "text", 200),
    ("title", "text", 200),
    ("version", "text", 10),
    ("product_types", "text", 20),
    ("units", "int", None),
    ("developer_proceeds", "money", None),
    ("begin_date", "text", 20),
    ("end_date", "text", 20),
    ("customer_currency", "text", 5),
    ("country_code", "text", 5),
    ("country_proceeds", "text", 5),
    ("apple_id", "text", 40),
    ("customer_price", "money", None),
    ("promo_code", "text", 20),
    ("parent_id", "int", None),
    ("subscription", "text", 20),
    ("period", "text", 20),
    ("category", "text", 15),
    ("cmb", "text", 10),
    ("device", "text", 10),
    ("supported_platforms", "text", 15),
    ("proceeds_reason", "text", 100),
    ("preserved_pricing", "text", 250),
    ("client", "text", 250),
)

COLUMN_NAMES: tuple[str, ...] = tuple(c[0] for c in REPORT_COLUMNS)

# Money is read exactly with two decimals; the whole-units mode truncates.
MONEY_TYPE = "decimal(18,2)"

ARCHIVE_ROOT = "archive/"
INBOX_PREFIX = "inbox/"


@dataclass(frozen=True)
class Layout:
    name: str
    prefix: str
    n_fields: int
    first_day: dt.date | None
    last_day: dt.date | None

    @property
    def columns(self) -> tuple[str, ...]:
        return COLUMN_NAMES[: self.n_fields]



# Layout name, archive prefix, field count and inclusive report-day range.
LAYOUTS: tuple[Layout, ...] = (
    Layout("v1", "archive/old_files/", 22, None, dt.date(2015, 10, 25)),
    Layout("v2", "archive/new_files/", 24, dt.date(2015, 10, 26), dt.date(2016, 6, 13)),
    Layout("v3", "archive/new_files_2/", 25, dt.date(2016, 6, 14), dt.date(2016, 9, 11)),
    Layout("v4", "archive/new_files_3/", 27, dt.date(2016, 9, 12), None),
)

BY_NAME: dict[str, Layout] = {lay.name: lay for lay in LAYOUTS}
LEGACY_LAYOUTS: tuple[str, ...] = ("v1", "v2")

# First report day the daily job backfills by default.
BACKFILL_START = dt.date(2016, 6, 14)


"""Column expressions shared by the jobs.

Every function here returns a built-in Spark ``Column``; nothing runs in
Python per row, so all of it stays inside whole-stage code generation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesledger.layouts import ARCHIVE_ROOT, INBOX_PREFIX, LAYOUTS

# Product-type codes and their readable labels; codes match exactly and
# case-sensitively, anything else is "Unknown".
PRODUCT_TYPE_LABELS: tuple[tuple[str, str], ...] = (
    ("IAY", "In-App Purchase"),
    ("3F", "Re-Download"),
    ("3T", "IPad Re-Download"),
    ("1F", "Download"),
    ("7", "IPhone IPod Update"),
    ("1", "IPhone IPod Download"),
    ("IA3", "Restore In-App Purchase"),
    ("7F", "Update"),
    ("IA1", "In-App Purchase"),
    ("1T", "IPad Download"),
    ("7T", "IPad Update"),
)
UNKNOWN_LABEL = "Unknown"

_DATE_TEXT_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
SECONDS_PER_DAY = 86400


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def product_type(code: str | Column) -> Column:
    """Readable label of a raw product-type code."""
    code = col(code)
    expr = F
    for raw, label in PRODUCT_TYPE_LABELS:
        expr = expr.when(code == F.lit(raw), F.lit(label))
    return expr.otherwise(F.lit(UNKNOWN_LABEL))


def report_date(text: str | Column) -> Column:
    """``MM/dd/yyyy`` text as a date, NULL when not exactly that shape or not a real day."""
    text = col(text)
    return F.when(
        text.rlike(_DATE_TEXT_PATTERN), F.try_to_date(text, "MM/dd/yyyy")
    )


def strict_report_date(text: str | Column, what: str = "begin_date") -> Column:
    """Like :func:`report_date`, but a non-NULL text that is not a valid date fails the job."""
    text = col(text)
    # Parsed once for each row: the text is looked at again only where that gave no date.
    invalid = F.raise_error(F.concat(F.lit(f"invalid {what}: "), text))
    return F.coalesce(report_date(text), F.when(text.isNotNull(), invalid).cast("date"))


def epoch_day(seconds: str | Column) -> Column:
    """UTC calendar day of an epoch-seconds value, independent of the session time zone."""
    seconds = col(seconds)
    return F.date_from_unix_date(F.floor(seconds / F.lit(SECONDS_PER_DAY)).cast("int"))


def utc_instant(wall_clock: str | Column) -> Column:
    """A zone-less UTC wall-clock time as a timestamp, whatever the session time zone."""
    return F.concat(col(wall_clock).cast("string"), F.lit("Z")).cast("timestamp")


def month_start(day: str | Column) -> Column:
    return F.trunc(col(day), "month")


def effective_rate(rate: str | Column, previous: str | Column) -> Column:
    """The day's rate, else the carried one."""
    return F.coalesce(col(rate), col(previous))


def eur_amount(units: str | Column, price: str | Column, rate: str | Column) -> Column:
    """``units * (price / rate)`` as an unrounded double.

    Adding 0.0 turns a negative zero into zero so equal amounts de-duplicate.
    A zero rate fails the job rather than producing an infinity.
    """
    units, price, rate = col(units), col(price), col(rate)
    amount = units.cast("double") * (price.cast("double") / rate) + F.lit(0.0)
    return F.when(
        rate == F.lit(0.0),
        F.raise_error(F.lit("exchange rate of 0 met while converting to euros")),
    ).otherwise(amount)


def _report_name(path: str | Column) -> Column:
    """The file name when it has the report shape ``S_D_<vendor>_<date>.txt.gz``, else NULL."""
    base = F.substring_index(col(path), "/", -1)
    return F.when(base.startswith("S_D_") & base.endswith(".txt.gz"), base)


def file_day(path: str | Column) -> Column:
    """Report day in a report file name: ``yyyyMMdd`` or ``yyyy-MM-dd``."""
    name = _report_name(path)
    day_text = F.translate(F.substring_index(F.substring_index(name, "_", -1), ".", 1), "-", "")
    return F.try_to_date(day_text, "yyyyMMdd")


def file_vendor(path: str | Column) -> Column:
    """Vendor number in a report file name, NULL when the name has another shape."""
    vendor = F.regexp_extract(_report_name(path), r"^S_D_(.+)_[0-9-]+\.txt\.gz$", 1)
    return F.when(vendor != F.lit(""), vendor)


def prefix_layout(path: str | Column) -> Column:
    """Layout of an archive file from its prefix; NULL outside the archive prefixes."""
    path = col(path)
    expr = F
    for lay in LAYOUTS:
        expr = expr.when(path.startswith(lay.prefix), F.lit(lay.name))
    return expr.otherwise(F.lit(None).cast("string"))


def day_layout(day: str | Column) -> Column:
    """Layout whose report-day range holds ``day`` (both ends inclusive)."""
    day = col(day)
    expr = F
    for lay in LAYOUTS:
        cond = F.lit(True)
        if lay.first_day is not None:
            cond = cond & (day >= F.lit(lay.first_day))
        if lay.last_day is not None:
            cond = cond & (day <= F.lit(lay.last_day))
        expr = expr.when(day.isNotNull() & cond, F.lit(lay.name))
    return expr.otherwise(F.lit(None).cast("string"))


def layout_prefix(layout: str | Column) -> Column:
    layout = col(layout)
    expr = F
    for lay in LAYOUTS:
        expr = expr.when(layout == F.lit(lay.name), F.lit(lay.prefix))
    return expr.otherwise(F.lit(None).cast("string"))


def layout_field_count(layout: str | Column) -> Column:
    layout = col(layout)
    expr = F
    for lay in LAYOUTS:
        expr = expr.when(layout == F.lit(lay.name), F.lit(lay.n_fields))
    return expr.otherwise(F.lit(None).cast("int"))


def store_prefix(path: str | Column) -> Column:
    """Archive prefix or ``inbox/`` that a stored file lies under."""
    path = col(path)
    expr = F
    for lay in LAYOUTS:
        expr = expr.when(path.startswith(lay.prefix), F.lit(lay.prefix))
    return expr.when(path.startswith(INBOX_PREFIX), F.lit(INBOX_PREFIX)).otherwise(
        F.lit(None).cast("string")
    )


def is_inbox(path: str | Column) -> Column:
    return col(path).startswith(INBOX_PREFIX)


def delivered_name(vendor: str | Column, day: str | Column) -> Column:
    """Name of a report as the store delivers it: ``S_D_<vendor>_<yyyyMMdd>.txt.gz``."""
    return F.concat(
        F.lit("S_D_"), col(vendor), F.lit("_"), F.date_format(col(day), "yyyyMMdd"), F.lit(".txt.gz")
    )


def archive_key(layout: str | Column, vendor: str | Column, day: str | Column) -> Column:
    """Archive path of a report: ``<prefix><yyyyMMdd>/S_D_<vendor>_<yyyy-MM-dd>.txt.gz``."""
    day = col(day)
    return F.concat(
        layout_prefix(layout),
        F.date_format(day, "yyyyMMdd"),
        F.lit("/S_D_"),
        col(vendor),
        F.lit("_"),
        F.date_format(day, "yyyy-MM-dd"),
        F.lit(".txt.gz"),
    )


def any_of(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds, F.lit(False))


def sum_or_zero(c: str | Column) -> Column:
    return F.coalesce(F.sum(col(c)), F.lit(0))

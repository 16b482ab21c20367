"""Reading report lines: raw fields, layout typing and load validation.

A report line is split at every TAB into text fields that are bound to the
report columns by position. A load is strict: a field count other than the
layout's, a number that is not an integer or a two-decimal amount, or a text
wider (in UTF-8 bytes) than its declared width is a violation, and any
violation fails a typed load. ``load_violations`` lists them as rows instead.

Validation and typing are plain column expressions over ``split``; the
failure is a ``raise_error`` inside a filter, so a clean load costs no extra
pass over the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesledger.functions import columns as C
from salesledger.functions.sizing import line_tasks
from salesledger.layouts import ARCHIVE_ROOT, BY_NAME, COLUMN_NAMES, MONEY_TYPE, REPORT_COLUMNS

FIELD_SEPARATOR = "\t"
NULL_MARK = "\\N"
_INT_PATTERN = r"^-?[0-9]+\z"
_MONEY_PATTERN = r"^-?[0-9]+(\.[0-9]{1,2})?\z"

TYPED_KEY_COLUMNS = ("file_path", "line_no", "layout", "report_day")


def fields_of(line: str | Column) -> Column:
    """The TAB-separated pieces of a line, unchanged and in order; trailing empties kept."""
    return F.split(C.col(line), FIELD_SEPARATOR, -1)


def with_fields(df: DataFrame, line: str = "line") -> DataFrame:
    """Add the line's ``fields`` as a column of its own, computed once per line.

    The array comes out of a one-element ``explode``: a generator output is
    a column the optimizer cannot substitute back into later filters, so the
    27 field checks all read the same array instead of each splitting the
    line again.
    """
    return df.select("*", F.explode(F.array(fields_of(line))).alias("fields"))


def data_lines(lines: DataFrame, prefix: str | None = ARCHIVE_ROOT) -> DataFrame:
    """Lines after the header of every file under ``prefix`` (all files when None)."""
    out = lines.filter(F.col("line_no") > 1)
    if prefix:
        out = out.filter(F.col("file_path").startswith(prefix))
    return out


def dealt_lines(lines: DataFrame) -> DataFrame:
    """Report lines dealt to tasks of a bounded size, the lines of a report together.

    A table's own files give tasks that grow with the archive.
    """
    return lines.repartition(line_tasks(lines), "file_path")


def scan_reports(lines: DataFrame, prefix: str | None = ARCHIVE_ROOT) -> DataFrame:
    """Raw text fields of every data line under a prefix, bound by position."""
    fields = fields_of("line")
    return data_lines(lines, prefix).select(
        "file_path",
        "line_no",
        F.size(fields).alias("field_count"),
        fields.alias("fields"),
    )


def line_layout(path: str | Column, report_day: str | Column | None = None) -> Column:
    """Archive files take the layout of their prefix, inbox files that of their day."""
    path = C.col(path)
    day = C.file_day(path) if report_day is None else C.col(report_day)
    return F.coalesce(C.prefix_layout(path), F.when(C.is_inbox(path), C.day_layout(day)))


def with_layout(df: DataFrame, archive_only: bool = False) -> DataFrame:
    """Add ``report_day`` (from the file name) and then ``layout``.

    The day is its own column first, so the layout rule reads it instead of
    re-parsing the name once per day range.
    """
    dated = df.withColumn("report_day", C.file_day("file_path"))
    layout = C.prefix_layout("file_path") if archive_only else line_layout("file_path", "report_day")
    return dated.withColumn("layout", layout)


def _valid_int(raw: Column) -> Column:
    return raw.isin("", NULL_MARK) | (raw.rlike(_INT_PATTERN) & raw.try_cast("int").isNotNull())


def _valid_money(raw: Column) -> Column:
    return raw.isin("", NULL_MARK) | (
        raw.rlike(_MONEY_PATTERN) & raw.try_cast(MONEY_TYPE).isNotNull()
    )


def _too_wide(fields: Column) -> Column:
    """True when a text field has more bytes than its declared width."""
    widths = F.array(*[F.lit(width).cast("int") for _, _, width in REPORT_COLUMNS])
    wide = F.zip_with(fields, widths, lambda raw, width: F.octet_length(raw) > width)
    return F.exists(wide, lambda is_wide: F.coalesce(is_wide, F.lit(False)))


def is_broken(fields: Column, layout: Column) -> Column:
    """True when a line breaks its layout's field count, a declared type or a width.

    Lines of an unknown layout are not judged. Fields past a line's last one are
    never bad: a line whose count differs from its layout's is judged on the count
    alone. The widths are checked by one expression over the array: with one for
    each field, the method that Spark generates is too long for Java to compile.
    """
    n = C.layout_field_count(layout)
    valid = {"int": _valid_int, "money": _valid_money}
    bad_numbers = [~valid[kind](F.get(fields, i)) for i, (_, kind, _) in enumerate(REPORT_COLUMNS) if kind in valid]
    any_bad = F.coalesce(C.any_of([*bad_numbers, _too_wide(fields)]), F.lit(False))
    return F.coalesce(n.isNotNull() & ((F.size(fields) != n) | any_bad), F.lit(False))


def _spec(values: list) -> Column:
    return F.array(*[F.lit(v) for v in values])


def _bad_at(raw: Column, pos: Column) -> Column:
    """Whether ``raw`` breaks the declared type or width of report column ``pos``."""
    kind = F.get(_spec([k for _, k, _ in REPORT_COLUMNS]), pos)
    width = F.get(_spec([w or 0 for _, _, w in REPORT_COLUMNS]), pos)
    return (
        F.when(kind == F.lit("text"), F.octet_length(raw) > width)
        .when(kind == F.lit("int"), ~_valid_int(raw))
        .otherwise(~_valid_money(raw))
    )


def load_violations(lines: DataFrame, prefix: str | None = None) -> DataFrame:
    """Every field of every data line that breaks its layout, archive and inbox alike.

    Lines are first screened with the compiled :func:`is_broken`; only the
    (rare) broken ones are exploded field by field to name what is wrong. A
    line with the wrong field count gives one row for column ``*``.
    """
    base = with_fields(with_layout(data_lines(lines, prefix).select("file_path", "line_no", "line")))
    broken = base.where(is_broken(F.col("fields"), F.col("layout")))
    n = C.layout_field_count("layout")
    count = F.size("fields")
    items = F.when(count != n, F.array(F.lit(None).cast("string"))).otherwise(F.col("fields"))
    exploded = broken.select(
        "file_path",
        "line_no",
        "layout",
        (count != n).alias("_count_problem"),
        count.cast("string").alias("_count"),
        F.posexplode(items).alias("_pos", "_raw"),
    )
    kind = F.get(_spec([k for _, k, _ in REPORT_COLUMNS]), F.col("_pos"))
    out = exploded.where(F.col("_count_problem") | _bad_at(F.col("_raw"), F.col("_pos")))
    return out.select(
        "file_path",
        "line_no",
        "layout",
        F.when(F.col("_count_problem"), F.lit("*"))
        .otherwise(F.get(_spec(list(COLUMN_NAMES)), F.col("_pos")))
        .alias("column"),
        F.when(F.col("_count_problem"), F.col("_count")).otherwise(F.col("_raw")).alias("value"),
        F.when(F.col("_count_problem"), F.lit("field_count"))
        .when(kind == F.lit("text"), F.lit("width"))
        .otherwise(F.lit("type"))
        .alias("reason"),
    )


def _typed_value(raw: Column, kind: str, whole_units: bool) -> Column:
    if kind == "text":
        return F.when(raw != F.lit(NULL_MARK), raw)
    if kind == "int":
        return F.when(~raw.isin("", NULL_MARK), raw.try_cast("int"))
    amount = F.when(~raw.isin("", NULL_MARK), raw.try_cast(MONEY_TYPE))
    if whole_units:
        # Truncate toward zero, as a warehouse with bare decimal columns stores it.
        amount = amount.cast("bigint").cast(MONEY_TYPE)
    return amount


def fail_on_broken(df: DataFrame, fields: str = "fields", layout: str = "layout") -> DataFrame:
    """Fail the job when any row breaks its layout; a no-op pass otherwise."""
    message = F.concat(
        F.lit("report line breaks its layout: "),
        F.col("file_path"),
        F.lit(" line "),
        F.col("line_no").cast("string"),
    )
    return df.filter(
        F.when(is_broken(F.col(fields), F.col(layout)), F.raise_error(message)).otherwise(F.lit(True))
    )


def type_lines(
    lines: DataFrame,
    whole_units: bool = False,
    check: bool = True,
    keep: tuple[str, ...] = (),
    archive_only: bool = True,
) -> DataFrame:
    """Type data lines (already filtered to data lines) by their layout.

    ``keep`` names input columns, such as the raw ``line``, carried along.
    With ``archive_only`` the layout comes from the prefix alone.
    """
    keyed = with_layout(
        lines.select(*keep, "file_path", "line_no", F.col("line").alias("_line")), archive_only
    )
    staged = with_fields(keyed, "_line")
    if check:
        staged = fail_on_broken(staged)
    typed = [
        _typed_value(F.get(F.col("fields"), i), kind, whole_units).alias(name)
        for i, (name, kind, _) in enumerate(REPORT_COLUMNS)
    ]
    # Reading the split fields keeps later filters on the layout behind the check,
    # so a broken line of a layout that is filtered out still fails the load.
    checked_layout = F.when(F.size("fields") > 0, F.col("layout")).alias("layout")
    keys = [checked_layout if name == "layout" else name for name in TYPED_KEY_COLUMNS]
    return staged.select(*keys, *typed, *keep)


def archive_lines(lines: DataFrame, layouts: tuple[str, ...] | None = None) -> DataFrame:
    """Archive data lines, optionally of some layouts only (the prefix filter reaches the scan)."""
    src = data_lines(lines, ARCHIVE_ROOT)
    if layouts is not None:
        prefixes = [BY_NAME[name].prefix for name in layouts]
        src = src.filter(C.any_of([F.col("file_path").startswith(p) for p in prefixes]))
    return src


def typed_report_lines(
    lines: DataFrame,
    whole_units: bool = False,
    layouts: tuple[str, ...] | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Every archive data line typed by the layout of its prefix.

    ``layouts`` restricts the load to some prefixes; the prefix filter reaches
    the Parquet scan. Any violation among the loaded lines fails the job.
    """
    return type_lines(archive_lines(lines, layouts), whole_units=whole_units, keep=keep)


def text_field(line: str | Column, position: int) -> Column:
    """Field ``position`` (1-based) of a line, read without splitting the whole line."""
    piece = F.substring_index(F.substring_index(C.col(line), FIELD_SEPARATOR, position), FIELD_SEPARATOR, -1)
    return F.when(piece != F.lit(NULL_MARK), piece)


def raw_sale_keys(archive: DataFrame) -> DataFrame:
    """(layout, customer_currency, begin_date) of archive lines, read cheaply.

    Used where only these keys are needed next to a full, validated load of
    the same lines: a broken line fails that load, so it needs no check here.
    """
    position = {name: i + 1 for i, name in enumerate(COLUMN_NAMES)}
    return archive.select(
        C.prefix_layout("file_path").alias("layout"),
        text_field("line", position["customer_currency"]).alias("customer_currency"),
        text_field("line", position["begin_date"]).alias("begin_date"),
    )

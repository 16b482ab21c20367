"""The euro sales table kept current while reports stream in, in any order.

A late report can change the rate that other days' sales were converted with:
where a day's quote is missing, the rate before it among days that had sales is
carried, and the late report may bring such a day. So each micro-batch
works out the small table of rates by sale day before and after it. Rows of
days whose rates differ are withdrawn and issued again; all others stay.

A batch commits its new rows, its changes to the table and what was wrong
with broken reports together. The table is the sum of all changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesledger.functions.sizing import broadcast_if_small, feed_bounds
from salesledger.operators import rates as R
from salesledger.operators import reports as RP
from salesledger.operators import sales as S
from salesledger.operators import storage as ST
from salesledger.operators.ledger import SALES_SCHEMA, VIOLATION_SCHEMA
from salesledger.session import saved
from salesledger.streaming.reports import run_stream

_UNCONVERTED = SALES_SCHEMA.replace("date date", "sale_date date").replace("eur_amount double, ", "")
PARTS = {
    "rows": f"layout string, {_UNCONVERTED}",
    "changes": f"layout string, {SALES_SCHEMA}, change bigint",
    "violations": VIOLATION_SCHEMA,
}
KEY = ["layout", "customer_currency", "sale_date"]


def _rates_by_day(keys: DataFrame, rates: DataFrame) -> DataFrame:
    """The distinct rates that sales of each layout, currency and day convert with."""
    met = R.matched_rates(keys, rates).toDF("layout", "customer_currency", "sale_date", "timestamp", "rate", "effective_rate")
    return met.groupBy(*KEY).agg(R.distinct_rates().alias("rates"))


def _changes(rows: DataFrame, change: int) -> DataFrame:
    """Rows with their ``rates`` as changes of the published table."""
    converted = rows.withColumn("eur_amount", F.explode(S.distinct_amounts())).withColumnRenamed("sale_date", "date")
    return converted.select("layout", *S.SALES_COLUMNS, F.lit(change).cast("bigint").alias("change"))


def apply_batch(lines: DataFrame, rates: DataFrame, root: str, batch_id: int) -> None:
    """Take whole reports into the table; a batch that was committed before is left alone."""
    spark = lines.sparkSession
    last = ST.current_version(spark, root)
    if last and int(last.split("-")[0]) >= batch_id:
        return
    archive = RP.data_lines(lines)
    violations = saved(RP.load_violations(archive))
    clean = archive.join(violations.select("file_path").distinct(), "file_path", "left_anti")
    known = ST.read_all(spark, root, PARTS["rows"], "rows")
    new = saved(S.sale_rows(RP.type_lines(clean, check=False)).subtract(known))

    # Small tables: no more rows than the feed has for each layout.
    bound = 4 * feed_bounds(rates)[0]
    known_keys = saved(R.sale_keys(known))
    before = _rates_by_day(known_keys, rates).withColumnRenamed("rates", "old_rates")
    after = saved(_rates_by_day(known_keys.union(R.sale_keys(new)).distinct(), rates))
    moved = after.join(before, KEY).where(~F.col("rates").eqNullSafe(F.col("old_rates")))
    touched = saved(known.join(broadcast_if_small(moved, bound), KEY))
    withdrawn = touched.drop("rates").withColumnRenamed("old_rates", "rates")
    changes = (
        _changes(new.join(broadcast_if_small(after, bound), KEY, "left"), 1)
        .union(_changes(withdrawn, -1))
        .union(_changes(touched, 1))
    )
    columns = [c for c in changes.columns if c != "change"]
    changes = changes.groupBy(*columns).agg(F.sum("change").alias("change")).where("change <> 0")

    version = f"{batch_id:012d}-{ST.new_version()}"
    for part, found in {"rows": new, "changes": changes, "violations": violations}.items():
        found.write.parquet(f"{ST.version_path(root, version)}/{part}")
    ST.commit(spark, root, version)
    ST.merge_batches(spark, root, PARTS, merged=f"{batch_id:012d}-{ST.new_version()}")


def keep_sales_table(lines: DataFrame, rates: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Follow a stream of report lines, each batch holding whole reports.

    An invalid sale date or a rate of 0 stops the stream; the table of the batch before stays.
    """
    return run_stream(lines, checkpoint, lambda batch, number: apply_batch(batch, rates, root, number), available_now=available_now)


def change_log(spark: SparkSession, root: str) -> DataFrame:
    """Rows added to the table (1) and withdrawn from it (-1), of all batches."""
    return ST.read_all(spark, root, PARTS["changes"], "changes")


def current_table(spark: SparkSession, root: str) -> DataFrame:
    """The sales table after the last batch: what the change log adds up to."""
    changes = change_log(spark, root)
    summed = changes.groupBy("layout", *S.SALES_COLUMNS).agg(F.sum("change").alias("change"))
    return summed.where("change > 0").select(*S.SALES_COLUMNS)

"""Jobs that learn from the archive and the rate feed.

Every model here is a handful of grouped aggregates (counts, sums, means),
so learning is an ordinary distributed aggregation and applying the model is
a join against a small table of parameters. Windows only run over already
aggregated series (one row per currency and day, or per app and day).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesledger.functions import columns as C
from salesledger.functions.sizing import broadcast_if_small
from salesledger.operators import rates as R
from salesledger.operators import reports as RP
from salesledger.plans.conversion import consolidate_sales
from salesledger.session import saved
from salesledger.sources import tables as T


# --- Rates -------------------------------------------------------------------------------


def impute_rates(rates: DataFrame) -> DataFrame:
    """A rate for every currency and day of its span, quoted days kept as they are.

    A day between two quoted days takes the geometric interpolation of their
    rates (linear when a rate is not positive), which follows the currency's
    path instead of holding the old rate flat. Days after the last quote
    extend it with the currency's mean daily log change over its quoted
    days; days before the first quote take the first rate.
    """
    best = R.best_daily_quote(rates)
    span = best.groupBy("currency").agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = span.select("currency", F.explode(F.sequence("lo", "hi")).alias("day"))
    known = best.where(F.col("rate").isNotNull()).select("currency", "day", "rate")
    filled = days.join(known, ["currency", "day"], "left")

    back = Window.partitionBy("currency").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    ahead = Window.partitionBy("currency").orderBy("day").rowsBetween(0, Window.unboundedFollowing)
    point = F.when(F.col("rate").isNotNull(), F.struct(F.col("day").alias("d"), F.col("rate").alias("r")))
    series = filled.select(
        "currency",
        "day",
        "rate",
        F.last(point, ignorenulls=True).over(back).alias("prev"),
        F.first(point, ignorenulls=True).over(ahead).alias("next"),
    )
    drift = _log_drift(known)
    series = series.join(drift, "currency", "left")

    gap = F.datediff(F.col("next.d"), F.col("prev.d")).cast("double")
    frac = F.datediff(F.col("day"), F.col("prev.d")).cast("double") / gap
    positive = (F.col("prev.r") > 0) & (F.col("next.r") > 0)
    geometric = F.exp(F.log(F.col("prev.r")) + (F.log(F.col("next.r")) - F.log(F.col("prev.r"))) * frac)
    linear = F.col("prev.r") + (F.col("next.r") - F.col("prev.r")) * frac
    ahead_days = F.datediff(F.col("day"), F.col("prev.d")).cast("double")
    extended = F.when(
        F.col("prev.r") > 0, F.col("prev.r") * F.exp(F.coalesce(F.col("drift"), F.lit(0.0)) * ahead_days)
    ).otherwise(F.col("prev.r"))

    rate = (
        F.when(F.col("rate").isNotNull(), F.col("rate"))
        .when(F.col("prev").isNotNull() & F.col("next").isNotNull(), F.when(positive, geometric).otherwise(linear))
        .when(F.col("prev").isNotNull(), extended)
        .otherwise(F.col("next.r"))
    )
    method = (
        F.when(F.col("rate").isNotNull(), F.lit("quoted"))
        .when(F.col("prev").isNotNull() & F.col("next").isNotNull(), F.lit("interpolated"))
        .when(F.col("prev").isNotNull(), F.lit("extended"))
        .otherwise(F.lit("back_filled"))
    )
    return series.select(
        "currency",
        "day",
        rate.alias("rate"),
        method.alias("method"),
        F.col("prev.r").alias("carried_rate"),
    )


def _log_drift(known: DataFrame) -> DataFrame:
    """Per currency: mean daily change of the log rate between consecutive quoted days."""
    w = Window.partitionBy("currency").orderBy("day")
    steps = known.where(F.col("rate") > 0).select(
        "currency",
        (F.log("rate") - F.lag(F.log("rate")).over(w)).alias("dlog"),
        F.datediff("day", F.lag("day").over(w)).alias("ddays"),
    )
    return steps.groupBy("currency").agg((F.sum("dlog") / F.sum("ddays")).alias("drift"))


def impute_missing_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every currency-day with a rate, missing and NULL-quoted days filled from the currency's path."""
    return impute_rates(T.exchange_rates(spark, tables_dir))


# --- Revenue forecast --------------------------------------------------------------------


def forecast_revenue(sales: DataFrame, horizon: int = 28, half_life: float = 28.0) -> DataFrame:
    """Daily euro revenue per currency for ``horizon`` days after the last sale date.

    The model per currency: the mean revenue of each weekday plus a
    least-squares trend of what the weekday levels leave unexplained, over all
    days since the currency's first sale (days without sales count as 0). A day
    counts half as much as one ``half_life`` days later. Both are plain sums
    over the daily series, which is computed once.
    """
    daily = saved(
        sales.where(F.col("date").isNotNull()).groupBy("customer_currency", "date").agg(
            F.coalesce(F.sum("eur_amount"), F.lit(0.0)).alias("eur")
        )
    )
    last = F.broadcast(daily.agg(F.max("date").alias("last_date")))
    spans = daily.groupBy("customer_currency").agg(F.min("date").alias("first_date")).crossJoin(last)
    days = spans.select(
        "customer_currency", "last_date", F.explode(F.sequence("first_date", "last_date")).alias("date")
    )
    age = F.datediff("date", "last_date").cast("double")
    history = days.join(daily, ["customer_currency", "date"], "left").select(
        "customer_currency",
        "last_date",
        F.coalesce("eur", F.lit(0.0)).alias("eur"),
        age.alias("x"),
        F.pow(F.lit(0.5), -age / half_life).alias("w"),
        F.dayofweek("date").alias("weekday"),
    )
    weekday = history.groupBy("customer_currency", "weekday").agg(
        (F.sum(F.col("w") * F.col("eur")) / F.sum("w")).alias("weekday_level")
    )
    resid = history.join(weekday, ["customer_currency", "weekday"]).withColumn("r", F.col("eur") - F.col("weekday_level"))

    def weighed(*factors: str) -> Column:
        return F.sum(reduce(Column.__mul__, map(F.col, factors), F.col("w")))

    spread = weighed() * weighed("x", "x") - weighed("x") * weighed("x")
    trend = resid.groupBy("customer_currency", "last_date").agg(
        F.when(spread > 0, (weighed() * weighed("x", "r") - weighed("x") * weighed("r")) / spread).alias("slope"),
        (weighed("x") / weighed()).alias("x_mean"),
    )
    future = trend.select(
        "customer_currency",
        "slope",
        "x_mean",
        F.explode(F.sequence(F.date_add("last_date", 1), F.date_add("last_date", horizon))).alias("date"),
        "last_date",
    ).withColumn("weekday", F.dayofweek("date"))
    out = future.join(weekday, ["customer_currency", "weekday"], "left")
    x = F.datediff("date", "last_date").cast("double")
    forecast = F.coalesce("weekday_level", F.lit(0.0)) + F.coalesce("slope", F.lit(0.0)) * (x - F.col("x_mean"))
    return out.select(
        "customer_currency",
        "date",
        forecast.alias("forecast_eur"),
        F.coalesce("weekday_level", F.lit(0.0)).alias("weekday_level"),
        F.coalesce("slope", F.lit(0.0)).alias("trend_per_day"),
    )


def forecast_daily_revenue(spark: SparkSession, tables_dir: str, horizon: int = 28) -> DataFrame:
    """Daily euro revenue per currency for the four weeks after the last sale date."""
    return forecast_revenue(consolidate_sales(spark, tables_dir), horizon=horizon)


# --- Refund anomalies --------------------------------------------------------------------


def refund_anomalies(typed: DataFrame, min_history: int = 14, threshold: float = 3.0) -> DataFrame:
    """App-days whose share of refund lines stands out from the app's earlier days.

    For each app and report day: lines, refund lines (units < 0) and their
    share. The app's history is every earlier day: the mean and standard
    deviation of its daily share. An app with fewer than ``min_history``
    earlier days is held against the shares of all apps' days instead. A day is
    flagged when its share lies more than ``threshold`` deviations above the
    mean (or above a constant history).
    """
    days = typed.groupBy("apple_id", "report_day").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("units") < 0, 1)).alias("refund_lines"),
        F.coalesce(F.sum(F.when(F.col("units") < 0, -F.col("units"))), F.lit(0)).alias("refund_units"),
    ).withColumn("refund_share", F.col("refund_lines") / F.col("lines"))
    past = Window.partitionBy("apple_id").orderBy("report_day").rowsBetween(Window.unboundedPreceding, -1)
    pooled = days.agg(F.avg("refund_share").alias("all_mean"), F.stddev_pop("refund_share").alias("all_std"))
    known = F.count("refund_share").over(past)

    def history(own: Column, of_all: str) -> Column:
        return F.when(known >= min_history, own.over(past)).otherwise(F.col(of_all))

    stats = days.crossJoin(F.broadcast(pooled)).select(
        *days.columns,
        known.alias("history_days"),
        history(F.avg("refund_share"), "all_mean").alias("history_mean"),
        history(F.stddev_pop("refund_share"), "all_std").alias("history_std"),
    )
    z = F.when(
        F.col("history_std") > 0,
        (F.col("refund_share") - F.col("history_mean")) / F.col("history_std"),
    )
    flagged = stats.withColumn("z_score", z).where(
        (F.col("z_score") > threshold)
        | ((F.col("history_std") == 0) & (F.col("refund_share") > F.col("history_mean")))
    )
    return flagged.select(
        "apple_id",
        "report_day",
        "lines",
        "refund_lines",
        F.col("refund_units").cast("bigint").alias("refund_units"),
        "refund_share",
        "history_days",
        "history_mean",
        "history_std",
        "z_score",
    )


def refund_anomaly_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """App-days whose refund share is unusual given the app's own earlier days."""
    return refund_anomalies(RP.typed_report_lines(T.report_lines(spark, tables_dir)))


# --- Product-code classifier -------------------------------------------------------------

UNKNOWN = C.UNKNOWN_LABEL


def code_features(typed: DataFrame) -> DataFrame:
    """Low-cardinality features of a line that hint at its product type."""

    def kind(c: str) -> Column:
        return F.when(F.col(c).isNull(), F.lit("null")).when(F.col(c) == "", F.lit("empty")).otherwise(
            F.lit("set")
        )

    price = F.col("customer_price")
    return typed.select(
        "*",
        F.when(price.isNull(), "null").when(price == 0, "zero").when(price > 0, "paid").otherwise("negative").alias("f_price"),
        F.when(F.col("parent_id").isNotNull(), "parent").otherwise("none").alias("f_parent"),
        F.coalesce(F.col("device"), F.lit("null")).alias("f_device"),
        kind("version").alias("f_version"),
        kind("subscription").alias("f_subscription"),
    )


FEATURE_COLUMNS = ("customer_price", "parent_id", "device", "version", "subscription")
FEATURES = ("f_price", "f_parent", "f_device", "f_version", "f_subscription")


def train_code_model(known: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(priors, likelihoods) of a naive Bayes model: counts grouped by label and feature value.

    The lines are counted once per label and combination of features; both
    tables are sums over those counts.
    """
    label = C.product_type("product_types").alias("label")
    counts = saved(code_features(known).groupBy(label, *FEATURES).agg(F.count(F.lit(1)).alias("lines")))
    priors = counts.groupBy("label").agg(F.sum("lines").alias("n"))
    values = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in FEATURES]))
    stacked = counts.select("label", "lines", values.alias("fv")).select("label", "lines", "fv.*")
    likes = stacked.groupBy("feature", "value", "label").agg(F.sum("lines").alias("k"))
    return priors, likes


def classify_codes(lines: DataFrame, priors: DataFrame, likes: DataFrame) -> DataFrame:
    """Most likely label of each line, with its posterior probability.

    Lines are reduced to their distinct feature combinations, which are few;
    the combinations are scored against every label and joined back.
    """
    feats = saved(code_features(lines))
    combos = feats.select(*FEATURES).distinct()
    # Candidate labels are the fixed set of readable labels; priors join by label.
    candidates = sorted({label for _, label in C.PRODUCT_TYPE_LABELS})
    total = priors.agg(F.sum("n")).first()[0] or 0
    vocab = {r["feature"]: r["v"] for r in likes.groupBy("feature").agg(F.count_distinct("value").alias("v")).collect()}
    scored = combos.select(
        "*", F.explode(F.array(*[F.lit(label) for label in candidates])).alias("label")
    ).join(F.broadcast(priors), "label")
    score = F.log(F.col("n") / F.lit(total))
    for f in FEATURES:
        like = likes.where(F.col("feature") == f).select(
            F.col("value").alias(f"_{f}"), F.col("label").alias(f"_{f}_label"), F.col("k").alias(f"k_{f}")
        )
        scored = scored.join(
            like,
            (F.col(f) == F.col(f"_{f}")) & (F.col("label") == F.col(f"_{f}_label")),
            "left",
        )
        score = score + F.log(
            (F.coalesce(F.col(f"k_{f}"), F.lit(0)) + 1) / (F.col("n") + F.lit(vocab.get(f, 0)) + 1)
        )
    scored = scored.select(*FEATURES, "label", score.alias("log_p"))
    w = Window.partitionBy(*FEATURES)
    best = scored.select(
        *FEATURES,
        "label",
        F.exp(F.col("log_p") - F.max("log_p").over(w)).alias("odds"),
        F.row_number().over(w.orderBy(F.col("log_p").desc(), F.col("label"))).alias("rank"),
    )
    norm = best.groupBy(*FEATURES).agg(F.sum("odds").alias("z"))
    top = best.where(F.col("rank") == 1).join(norm, list(FEATURES)).select(
        *FEATURES,
        F.col("label").alias("predicted_type"),
        (F.col("odds") / F.col("z")).alias("confidence"),
    )
    top = saved(top)
    top = broadcast_if_small(top, bound=top.count())
    return feats.join(top, list(FEATURES), "left")


def product_code_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A product type for each archive line with an unknown code, learned from lines with known codes."""
    typed = RP.typed_report_lines(T.report_lines(spark, tables_dir))
    label = C.product_type("product_types")
    priors, likes = train_code_model(typed.where(label != UNKNOWN))
    unknown = typed.where(label == UNKNOWN).select("file_path", "line_no", "product_types", *FEATURE_COLUMNS)
    return classify_codes(unknown, priors, likes).select(
        "file_path", "line_no", "product_types", "predicted_type", "confidence"
    )

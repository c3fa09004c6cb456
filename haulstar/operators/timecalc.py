"""Time calculations: month-to-date, year-to-date, prior year and year-on-year for any measure.

Components are aggregated per day or month first (partial aggregation keeps the shuffle to one
row per period per partition), accumulated over a dense calendar with running window sums, and
only then finished into measures. The calendar filter is applied last, so earlier days and the
prior year still feed the windows. Prior periods are matched by an equi-join on a shifted month
key, never by counting rows back, so gaps in the data cannot misalign them.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from haulstar.operators.measures import COMPONENT_NAMES, aggregate_components, finish

COMPONENTS = list(COMPONENT_NAMES)


def _daily_components(enriched_fact: DataFrame) -> DataFrame:
    rows = enriched_fact.filter(F.col("pickup_ts").isNotNull())
    return aggregate_components(rows, [F.to_date("pickup_ts").alias("date")])


def running(enriched_fact: DataFrame, calendar: DataFrame, grain: str, names: list[str], suffix: str) -> DataFrame:
    """Measures accumulated from the start of each day's month (``grain='month'``) or year
    (``grain='year'``) through that day, for every calendar day. Null when the window is empty."""
    daily = _daily_components(enriched_fact)
    days = calendar.select("date").distinct().withColumn("_in_calendar", F.lit(True))
    dense = days.join(daily, "date", "full")
    period = [F.year("date")] if grain == "year" else [F.year("date"), F.month("date")]
    w = Window.partitionBy(*period).orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    acc = dense.select(
        "date",
        "_in_calendar",
        *[F.sum(F.coalesce(F.col(c), F.lit(0))).over(w).alias(c) for c in COMPONENTS],
    )
    out = acc.filter(F.col("_in_calendar"))
    empty = F.col("n") == 0
    return out.select(
        "date",
        *[F.when(~empty, finish(n)).alias(f"{n}_{suffix}") for n in names],
    )


def month_key(ts_or_date: Column) -> Column:
    return F.date_format(ts_or_date, "yyyy-MM")


def calendar_months(calendar: DataFrame) -> DataFrame:
    """Distinct ``yyyy-MM`` months of the calendar with the month twelve months earlier."""
    months = calendar.select(F.trunc("date", "month").alias("_m")).distinct()
    return months.select(
        month_key(F.col("_m")).alias("year_month"),
        month_key(F.add_months(F.col("_m"), -12)).alias("_prior_month"),
    )


def monthly_components(enriched_fact: DataFrame) -> DataFrame:
    rows = enriched_fact.filter(F.col("pickup_ts").isNotNull())
    return aggregate_components(rows, [month_key(F.col("pickup_ts")).alias("_month")])


def prior_year(enriched_fact: DataFrame, calendar: DataFrame, names: list[str]) -> DataFrame:
    """Each calendar month's measures beside the same month one year earlier (prefixed ``py_``).
    A month without fact rows gives nulls; the prior month may lie outside the calendar."""
    monthly = monthly_components(enriched_fact)
    months = calendar_months(calendar)
    cur = monthly.select(F.col("_month").alias("year_month"), *[F.col(c).alias(f"cur_{c}") for c in COMPONENTS])
    prev = monthly.select(F.col("_month").alias("_prior_month"), *[F.col(c).alias(f"py_{c}") for c in COMPONENTS])
    joined = months.join(cur, "year_month", "left").join(prev, "_prior_month", "left")
    cols = []
    for n in names:
        cols.append(F.when(F.col("cur_n").isNotNull(), finish(n, "cur_")).alias(n))
    for n in names:
        cols.append(F.when(F.col("py_n").isNotNull(), finish(n, "py_")).alias(f"py_{n}"))
    return joined.select("year_month", *cols)


def relative_change(current: Column, prior: Column) -> Column:
    """(current - prior) / prior; null when prior is null or 0; an empty current counts as 0."""
    cur = F.coalesce(current.cast(T.DoubleType()), F.lit(0.0))
    p = prior.cast(T.DoubleType())
    return F.when(p.isNotNull() & (p != 0), (cur - p) / p)


def year_on_year(prior_table: DataFrame, names: list[str]) -> DataFrame:
    """Relative change per month of each named measure from a ``prior_year`` table."""
    return prior_table.select(
        "year_month", *[relative_change(F.col(n), F.col(f"py_{n}")).alias(f"{n}_yoy") for n in names]
    )


def calculations_by(enriched_fact: DataFrame, by: list[str], start: date, end: date, names: list[str]) -> DataFrame:
    """Measures per group and calendar month in long form: the month's value, the year to date, the
    same month a year earlier and the relative change. Null for a period without rows.

    The fact is reduced to one row per group and month. Each of those rows is added to every period
    it belongs to: its own month, the year to date of the months after it, and the prior year of the
    month twelve months on. So no period is joined with another, and null groups need no care.
    """
    rows = enriched_fact.filter(F.col("pickup_ts").isNotNull())
    monthly = aggregate_components(rows, [*by, F.trunc(F.to_date("pickup_ts"), "month").alias("_from")])
    month, step = F.col("_from"), F.expr("interval 1 month")
    december = F.make_date(F.year(month), F.lit(12), F.lit(1))

    def in_period(role: str, months: Column) -> Column:
        return F.transform(months, lambda m: F.struct(F.lit(role).alias("role"), m.cast("date").alias("month")))

    # Every group has every month of the calendar, whether or not it has rows there.
    calendar = F.sequence(F.trunc(F.lit(start), "month"), F.lit(end), step)
    periods = F.concat(in_period("value", F.array(month)), in_period("ytd", F.sequence(month, december, step)),
                       in_period("py", F.array(F.add_months(month, 12))), in_period("none", calendar))
    totals = (monthly.select(*by, *COMPONENTS, F.inline(periods)).where(F.col("month").between(F.trunc(F.lit(start), "month"), F.lit(end)))
              .groupBy(*by, "month", "role").agg(*[F.sum(c).alias(c) for c in COMPONENTS]))
    pairs = F.inline(F.array(*[F.struct(F.lit(n).alias("measure"), finish(n).cast("double").alias("v")) for n in names]))
    long = totals.select(*by, month_key(F.col("month")).alias("year_month"), "role", pairs)

    def of(role: str, name: str) -> Column:
        return F.max(F.when(F.col("role") == role, F.col("v"))).alias(name)

    wide = long.groupBy(*by, "year_month", "measure").agg(of("value", "value"), of("ytd", "value_ytd"), of("py", "value_py"))
    return wide.withColumn("yoy", relative_change(F.col("value"), F.col("value_py")))

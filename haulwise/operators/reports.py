"""Fleet reports over conformed weighings and orders.

All reports aggregate before they rank or join, so a hot vehicle (one truck can
hold a tenth of all weighings) is absorbed by map-side partial aggregation and
every window runs over already-aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulwise.functions import with_equipment_key


def _named() -> F.Column:
    """A non-empty canonical vehicle key."""
    return F.col("equipo") != ""


def _dated() -> F.Column:
    """Rows of a group with a period.

    A filter on a cleaned column would be pushed to the scan and clean every row there
    once more, so reports filter on an aggregate like this one.
    """
    return F.count("year").alias("_dated")


def fleet_monthly_tonnage(weighings: DataFrame) -> DataFrame:
    """Per calendar month of the haul: tonnes, loads and distinct named vehicles."""
    return (
        weighings.groupBy(F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"))
        .agg(
            F.coalesce(F.sum("toneladas"), F.lit(0.0)).alias("toneladas"),
            F.count(F.lit(1)).alias("loads"),
            F.count_distinct(F.when(_named(), F.col("equipo"))).alias("vehicles"),
            _dated(),
        )
        .where("_dated > 0")
        .drop("_dated")
    )


def order_behaviour_rollup(orders: DataFrame, corrective: str = "PMM1", secondary: str = "PMM2") -> DataFrame:
    """Order counts at vehicle-month, month, year and overall levels (a rollup).

    ``grouping_id`` tells a data null (an unparsed period) from a rolled-up
    column, so unparsed periods keep their own groups at every level.
    """
    levels = F.when(F.col("_gid") == 0, "equipo").when(F.col("_gid") == 1, "month")
    levels = levels.when(F.col("_gid") == 3, "year").otherwise("all")
    return (
        orders.select(
            F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"), "equipo", "clase"
        )
        .rollup("year", "month", "equipo")
        .agg(
            F.grouping_id().alias("_gid"),
            F.count(F.lit(1)).alias("om_total"),
            F.count_if(F.col("clase") == corrective).alias("om_pmm1"),
            F.count_if(F.col("clase") == secondary).alias("om_pmm2"),
        )
        .select(levels.alias("level"), "year", "month", "equipo", "om_total", "om_pmm1", "om_pmm2")
    )


def _top_per_year(totals: DataFrame, measure: str, k: int) -> DataFrame:
    w = Window.partitionBy("year").orderBy(F.col(measure).desc(), F.col("equipo").asc())
    return (
        totals.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("year", F.col("rank").cast("int").alias("rank"), "equipo", measure)
    )


def top_vehicles_corrective(orders: DataFrame, k: int = 10, corrective: str = "PMM1") -> DataFrame:
    """The k named vehicles with most corrective orders per start year."""
    totals = (
        orders.groupBy(F.col("year").cast("int").alias("year"), "equipo")
        .agg(F.count_if((F.col("clase") == corrective) & _named()).alias("om_pmm1"), _dated())
        .where("_dated > 0 and om_pmm1 > 0")
    )
    return _top_per_year(totals, "om_pmm1", k)


def top_vehicles_by_tonnage(weighings: DataFrame, k: int = 10) -> DataFrame:
    """The k named vehicles that hauled most parsed tonnes per haul year."""
    totals = (
        weighings.groupBy(F.col("year").cast("int").alias("year"), "equipo")
        .agg(F.sum(F.when(_named(), F.col("toneladas"))).alias("toneladas"), _dated())
        .where("_dated > 0 and toneladas is not null")
    )
    return _top_per_year(totals, "toneladas", k)


def order_duration_stats(orders: DataFrame) -> DataFrame:
    """Per (start year, class): orders, closed orders, mean and lower median days,
    negative durations.

    The median is exact: durations are counted per distinct value first, and a
    cumulative count over those value counts finds the smallest value with at
    least half of the closed orders at or below it.  Memory per group is bounded
    by the number of distinct durations, not by the number of orders.
    """
    keyed = orders.select(F.col("year").cast("int").alias("year"), "clase", "dias_om")
    base = keyed.groupBy("year", "clase").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count("dias_om").alias("n_closed"),
        F.avg("dias_om").alias("mean_days"),
        F.count_if(F.col("dias_om") < 0).alias("n_negative"),
    )
    by_value = keyed.where(F.col("dias_om").isNotNull()).groupBy("year", "clase", "dias_om").agg(
        F.count(F.lit(1)).alias("_n")
    )
    w = Window.partitionBy("year", "clase").orderBy("dias_om").rowsBetween(Window.unboundedPreceding, 0)
    g = Window.partitionBy("year", "clase")
    median = (
        by_value.withColumn("_cum", F.sum("_n").over(w))
        .withColumn("_total", F.sum("_n").over(g))
        .where(F.col("_cum") * 2 >= F.col("_total"))
        .groupBy("year", "clase")
        .agg(F.min("dias_om").alias("median_days"))
    )
    on = [F.col("b.year").eqNullSafe(F.col("m.year")), F.col("b.clase").eqNullSafe(F.col("m.clase"))]
    return (
        base.alias("b")
        .join(median.alias("m"), on, "left")
        .select("b.year", "b.clase", "n_orders", "n_closed", "mean_days", "median_days", "n_negative")
    )


def order_class_pivot(orders: DataFrame, classes: tuple[str, ...] = ("PMM1", "PMM2", "PMM3", "PMM4")) -> DataFrame:
    """Orders per (vehicle, start year), one count column per known class, plus
    other non-null classes and missing classes."""
    clase = F.col("clase")
    counts = [F.count_if(clase == c).alias(c.lower()) for c in classes]
    return orders.groupBy("equipo", F.col("year").cast("int").alias("year")).agg(
        *counts,
        F.count_if(clase.isNotNull() & ~clase.isin(*classes)).alias("other"),
        F.count_if(clase.isNull()).alias("missing"),
    )


def _keyed_spellings(raw: DataFrame, *by: str) -> DataFrame:
    """Rows counted per distinct raw spelling (and ``by`` columns), then keyed.

    Counting first means the key is computed once per spelling rather than per
    row, and a hot vehicle's rows collapse in map-side partial aggregation.
    """
    counted = raw.groupBy("raw", *by).agg(F.count(F.lit(1)).alias("_n"))
    return with_equipment_key(counted, "raw", "equipo")


def vehicle_key_variants(raw_keys: DataFrame) -> DataFrame:
    """Which raw spellings merge into each canonical key.

    ``raw_keys`` has ``raw`` and ``side`` ('hauling' or 'orders').  Rows are
    first counted per (spelling, side), so the final group of a key only sees
    its distinct spellings.
    """
    per_spelling = _keyed_spellings(raw_keys, "side")
    return per_spelling.groupBy("equipo").agg(
        F.sum("_n").cast("long").alias("n_rows"),
        F.count_distinct("raw").alias("n_variants"),
        F.array_sort(F.collect_set("raw")).alias("variants"),
        F.max(F.col("side") == "hauling").alias("in_hauling"),
        F.max(F.col("side") == "orders").alias("in_orders"),
    )


def unmatched_vehicle_keys(hauling_raw: DataFrame, order_raw: DataFrame) -> DataFrame:
    """Named keys seen on exactly one side, with that side's row count.

    Both inputs have one ``raw`` vehicle text column.
    """
    h = _keyed_spellings(hauling_raw).where(_named()).groupBy("equipo").agg(F.sum("_n").cast("long").alias("h_n"))
    o = _keyed_spellings(order_raw).where(_named()).groupBy("equipo").agg(F.sum("_n").cast("long").alias("o_n"))
    j = h.join(o, "equipo", "full")
    return j.where(F.col("h_n").isNull() | F.col("o_n").isNull()).select(
        "equipo",
        F.when(F.col("o_n").isNull(), "hauling_only").otherwise("orders_only").alias("side"),
        F.coalesce("h_n", "o_n").alias("n_rows"),
    )


def late_arrival_profile(weighings: DataFrame) -> DataFrame:
    """Landing delay of weighings per haul month (wall-clock times, no zone)."""
    delay = F.timestamp_diff("MICROSECOND", F.col("fecha"), F.col("cargado_en")) / F.lit(86_400_000_000)
    return (
        weighings.select(
            F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"), delay.alias("d")
        )
        .groupBy("year", "month")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("d") > 7).alias("n_late_7d"),
            F.count_if(F.col("d") > 30).alias("n_late_30d"),
            F.floor(F.max("d")).cast("long").alias("max_delay_days"),
            _dated(),
        )
        .where("_dated > 0")
        .drop("_dated")
    )


def approx_distinct_vehicles_per_month(weighings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct named vehicles per haul month."""
    return (
        weighings.groupBy(F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"))
        .agg(
            F.approx_count_distinct(F.when(_named(), F.col("equipo")), rsd).cast("double").alias("vehicles_est"), _dated()
        )
        .where("_dated > 0")
        .drop("_dated")
    )


def approx_weight_quantiles(weighings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per named vehicle: exact load count and sketch-based median and 90th percentile."""
    return (
        weighings.groupBy("equipo")
        .agg(
            F.count(F.when(_named(), F.col("toneladas"))).alias("n_loads"),
            F.percentile_approx("toneladas", [0.5, 0.9], accuracy).alias("_q"),
        )
        .where("n_loads > 0")
        .select("equipo", "n_loads", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def reliability_indicators(orders: DataFrame, corrective: str = "PMM1", horizon_days: float = 30.0) -> DataFrame:
    """MTBF, MTTR, availability and reliability per vehicle and month.

    ``orders`` are conformed current-state orders (one row per order number)
    with ``equipo, year, month, clase, dias_om``.  A failure is a corrective
    order started in the month; its repair time is its duration (negative or
    open durations are not repair times).  With D the days in the month and R
    the repair days:

    * ``mtbf_days``   = (D - R) / failures, null without failures;
    * ``mttr_days``   = R / failures with a duration, null without any;
    * ``availability`` = (D - R) / D, clipped to [0, 1];
    * ``reliability``  = exp(-horizon / MTBF), the chance of no failure within
      ``horizon_days`` under a constant failure rate; 1.0 without failures.
    """
    valid = orders.where(_named() & F.col("year").isNotNull())
    is_fail = F.col("clase") == corrective
    repair = F.when(is_fail & (F.col("dias_om") >= 0), F.col("dias_om"))
    per_month = valid.groupBy(
        "equipo", F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count_if(is_fail).alias("n_failures"),
        F.count(repair).alias("n_repairs"),
        F.coalesce(F.sum(repair), F.lit(0.0)).alias("repair_days"),
    )
    days = F.day(F.last_day(F.make_date("year", "month", F.lit(1)))).cast("double")
    up = F.greatest(days - F.col("repair_days"), F.lit(0.0))
    mtbf = F.when(F.col("n_failures") > 0, up / F.col("n_failures"))
    return per_month.select(
        "equipo",
        "year",
        "month",
        "n_orders",
        "n_failures",
        "repair_days",
        mtbf.alias("mtbf_days"),
        F.when(F.col("n_repairs") > 0, F.col("repair_days") / F.col("n_repairs")).alias("mttr_days"),
        F.least(up / days, F.lit(1.0)).alias("availability"),
        F.when(F.col("n_failures") == 0, F.lit(1.0))
        .when(mtbf > 0, F.exp(-F.lit(horizon_days) / mtbf))
        .otherwise(F.lit(0.0))
        .alias("reliability"),
    )

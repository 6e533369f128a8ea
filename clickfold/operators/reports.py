"""Shop-wide distributions behind the dashboard's chart tab.

All reports take any product fact DataFrame (the whole shop by default, or a
segment's matched rows). They group on low-cardinality keys, so Spark combines
counts map-side and shuffles only one partial row per key and task. Where a
report needs a total (densities, shares), it is computed over the few aggregated
rows, never over raw fact rows in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickfold.operators.segments import FUNNEL_STAGES

DEFAULT_MAP_ACTIONS = ("view", "add", "remove", "checkout")
PIVOT_ACTIONS = ("view", "add", "remove", "checkout")

# Hexagon grid of the map layer: mean earth radius in metres, the shop's home city
# as origin, and the hexagon radius in metres.
EARTH_RADIUS_M = 6371008.8
HOME_LATITUDE = 21.02
HOME_LONGITUDE = 105.78
HEX_RADIUS_M = 200.0

# Histogram bin width and the density grid over the shifted hour axis (7.0 .. 30.0).
HOUR_BIN_WIDTH = 0.1
GRID_START_TENTHS = 70
GRID_END_TENTHS = 300


def action_counts(fact: DataFrame) -> DataFrame:
    """Fact rows per action (NULL its own group)."""
    return fact.groupBy("action").agg(F.count(F.lit(1)).alias("events"))


def _stage_row(fact: DataFrame) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("s1")]
    aggs += [F.count_if(F.col("action") == action).alias(f"s{stage}")
             for stage, _, action in FUNNEL_STAGES if action]
    return fact.agg(*aggs)


def shop_funnel(fact: DataFrame) -> DataFrame:
    """The four funnel stages over all fact rows: visits, views, adds, checkouts."""
    stages = F.array(*[F.struct(F.lit(stage).alias("stage"), F.lit(name).alias("stage_name"),
                                F.col(f"s{stage}").alias("events"))
                       for stage, name, _ in FUNNEL_STAGES])
    return _stage_row(fact).select(F.inline(stages))


def funnel_percent(fact: DataFrame) -> DataFrame:
    """Each funnel stage as a percentage of the first stage (0 when the first is 0)."""
    first = F.col("s1")
    stages = F.array(*[F.struct(
        F.lit(stage).alias("stage"), F.col(f"s{stage}").alias("events"),
        F.when(first > 0, F.lit(100.0) * F.col(f"s{stage}") / first).otherwise(F.lit(0.0))
        .alias("percent_of_first")) for stage, _, _ in FUNNEL_STAGES])
    return _stage_row(fact).select(F.inline(stages))


def gender_counts(fact: DataFrame) -> DataFrame:
    """Fact rows per product gender as stored (case matters, NULL its own group)."""
    return fact.groupBy("gender").agg(F.count(F.lit(1)).alias("events"))


def gender_share(fact: DataFrame) -> DataFrame:
    """Male and female row counts and their shares of the two, to one decimal place."""
    counts = fact.agg(F.count_if(F.col("gender") == "male").alias("male"),
                      F.count_if(F.col("gender") == "female").alias("female"))
    total = F.col("male") + F.col("female")

    def share(col: str) -> Column:
        return F.when(total > 0, F.round(F.lit(100.0) * F.col(col) / total, 1)).otherwise(F.lit(0.0))

    rows = F.array(
        F.struct(F.lit("male").alias("gender"), F.col("male").alias("events"), share("male").alias("share_percent")),
        F.struct(F.lit("female").alias("gender"), F.col("female").alias("events"),
                 share("female").alias("share_percent")))
    return counts.select(F.inline(rows))


def checkouts_by(fact: DataFrame, column: str) -> DataFrame:
    """Checkout rows per value of ``column``; the NULL group counts 0 (non-NULL values only)."""
    return (fact.where(F.col("action") == "checkout")
            .groupBy(column).agg(F.count(column).alias("checkouts")))


BREAKDOWN_COLUMNS = ("rating", "device_name", "agent_name", "operating_system_name")


def checkout_breakdowns(fact: DataFrame) -> DataFrame:
    """The four checkout breakdowns from one scan: (dimension, value as text, checkouts)."""
    entries = F.array(*[F.struct(F.lit(c).alias("dimension"), F.col(c).cast("string").alias("value"))
                        for c in BREAKDOWN_COLUMNS])
    return (fact.where(F.col("action") == "checkout")
            .select(F.inline(entries))
            .groupBy("dimension", "value").agg(F.count("value").alias("checkouts")))


def hourly_actions(fact: DataFrame) -> DataFrame:
    """Fact rows per shifted hour of day and action."""
    return fact.groupBy("hour_of_day", "action").agg(F.count(F.lit(1)).alias("events"))


def hourly_pivot(fact: DataFrame) -> DataFrame:
    """One row per hour present, one count column per action (0 when none)."""
    return fact.groupBy("hour_of_day").agg(
        *[F.count_if(F.col("action") == a).alias(a) for a in PIVOT_ACTIONS])


def hour_histogram(fact: DataFrame, action: str = "checkout", width: float = HOUR_BIN_WIDTH) -> DataFrame:
    """Histogram of the shifted hour of one action: bin start, count and density.

    Bins are computed in exact decimal arithmetic; the total for the density is a
    window over the aggregated bins (at most a few hundred rows).
    """
    tenths = round(1 / width)
    x = F.col("hour_of_day").cast("decimal(10,1)")
    bins = (fact.where(F.col("action") == action).where(F.col("hour_of_day").isNotNull())
            .select((F.floor(x * tenths) / tenths).cast("decimal(5,1)").alias("bin_start"))
            .groupBy("bin_start").agg(F.count(F.lit(1)).alias("rows")))
    n = F.sum("rows").over(Window.partitionBy())
    return bins.select("bin_start", "rows", (F.col("rows") / (n * F.lit(width))).alias("density"))


def hour_density(fact: DataFrame, action: str = "checkout") -> DataFrame:
    """Gaussian kernel density of the shifted hour of one action on the grid 7.0, 7.1, ..., 30.0.

    Bandwidth is the sample standard deviation times n^(-1/5). The raw rows are
    first reduced to one count per distinct hour (at most 24 values), and the
    kernel sums run as higher-order functions over that short array, per grid
    point. No rows are returned when fewer than two values exist or all are equal.
    """
    values = (fact.where(F.col("action") == action).where(F.col("hour_of_day").isNotNull())
              .groupBy("hour_of_day").agg(F.count(F.lit(1)).alias("c")))
    stats = values.agg(
        F.sum("c").alias("n"),
        F.sum(F.col("c") * F.col("hour_of_day")).cast("double").alias("sx"),
        F.sum(F.col("c") * F.col("hour_of_day") * F.col("hour_of_day")).cast("double").alias("sxx"),
        F.collect_list(F.struct(F.col("hour_of_day").cast("double").alias("x"),
                                F.col("c").cast("double").alias("c"))).alias("points"))
    variance = (F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")) / (F.col("n") * (F.col("n") - 1))
    with_bw = (stats.where(F.col("n") >= 2)
               .withColumn("s", F.sqrt(variance))
               .where(F.col("s") > 0)
               .withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2))))
    grid = with_bw.select("n", "h", "points",
                          F.explode(F.sequence(F.lit(GRID_START_TENTHS), F.lit(GRID_END_TENTHS))).alias("t"))
    norm = 1.0 / math.sqrt(2.0 * math.pi)
    x = F.col("t").cast("double") / 10.0
    kernel_sum = F.aggregate(
        "points", F.lit(0.0),
        lambda acc, p: acc + p["c"] * F.exp(-F.pow((x - p["x"]) / F.col("h"), 2) / 2.0))
    return grid.select((F.col("t").cast("decimal(5,1)") / 10).cast("decimal(5,1)").alias("x"),
                       (kernel_sum * F.lit(norm) / (F.col("n") * F.col("h"))).alias("density"))


def event_locations(fact: DataFrame, actions=DEFAULT_MAP_ACTIONS) -> DataFrame:
    """Coordinates of fact rows whose action is listed (NULLs and repeats kept)."""
    return fact.where(F.col("action").isin(list(actions))).select("latitude", "longitude")


def hex_cells(lat: Column, lon: Column, radius_m: float = HEX_RADIUS_M,
              origin: tuple[float, float] = (HOME_LATITUDE, HOME_LONGITUDE)) -> tuple[Column, Column]:
    """Axial (q, r) hexagon coordinates of points on a local flat projection around ``origin``."""
    lat0, lon0 = origin
    x = F.lit(EARTH_RADIUS_M) * F.radians(lon - F.lit(lon0)) * F.lit(math.cos(math.radians(lat0)))
    y = F.lit(EARTH_RADIUS_M) * F.radians(lat - F.lit(lat0))
    q = (F.lit(math.sqrt(3.0) / 3.0) * x - y / 3.0) / radius_m
    r = (F.lit(2.0) * y / 3.0) / radius_m
    s = -q - r
    rq, rr, rs = F.floor(q + 0.5), F.floor(r + 0.5), F.floor(s + 0.5)
    dq, dr, ds = F.abs(rq - q), F.abs(rr - r), F.abs(rs - s)
    q_fixed = F.when((dq > dr) & (dq > ds), -rr - rs).otherwise(rq)
    r_fixed = F.when((dq > dr) & (dq > ds), rr).when(dr > ds, -rq - rs).otherwise(rr)
    return q_fixed.cast("long"), r_fixed.cast("long")


def hex_density(fact: DataFrame, actions=DEFAULT_MAP_ACTIONS, radius_m: float = HEX_RADIUS_M) -> DataFrame:
    """Located events per hexagon of ``radius_m`` around the home city."""
    points = event_locations(fact, actions).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    q, r = hex_cells(F.col("latitude"), F.col("longitude"), radius_m)
    return (points.select(q.alias("hex_q"), r.alias("hex_r"))
            .groupBy("hex_q", "hex_r").agg(F.count(F.lit(1)).alias("points")))


def week_pattern(fact: DataFrame) -> DataFrame:
    """Events, checkouts, users and days per weekday (1 = Sunday) and hour of the fact's calendar columns."""
    hours = ["day_of_week", F.col("hour_of_day").alias("hour")]
    # Counting per user and day first leaves few rows to find distinct users and days in.
    daily = (fact.groupBy(*hours, "interaction_date", "user_id")
             .agg(F.count("*").alias("events"), F.count_if(F.col("action") == "checkout").alias("checkouts")))
    return (daily.groupBy("day_of_week", "hour")
            .agg(F.sum("events").alias("events"), F.sum("checkouts").alias("checkouts"),
                 F.count_distinct("user_id").alias("users"), F.count_distinct("interaction_date").alias("days")))

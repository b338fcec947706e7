"""How many businesses are open at each time of the week, by state."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starhouse.sources.schemas import WEEKDAYS

DAY = 24 * 60
WEEK = 7 * DAY
HOURS = r"\A([01]?[0-9]|2[0-3]):([0-5]?[0-9])-([01]?[0-9]|2[0-3]):([0-5]?[0-9])\z"


def _open_times():
    """The stretches of the week, in minutes from Monday, in which a business is open: in order and apart from each other."""
    stretches = []
    for day, name in enumerate(WEEKDAYS):
        h1, m1, h2, m2 = (F.regexp_extract(name, HOURS, i).try_cast("int") for i in (1, 2, 3, 4))
        begin, end = h1 * 60 + m1, h2 * 60 + m2
        end = F.when(end > begin, end).otherwise(end + DAY)
        stretches.append(F.struct((begin + day * DAY).alias("begin"), (end + day * DAY).alias("end")))
    # Sunday runs on into Monday.
    stretches.append(F.struct(F.lit(0).alias("begin"), (stretches[-1]["end"] - WEEK).alias("end")))
    known = F.filter(F.array(*stretches), lambda x: x["end"] > x["begin"])

    def join(so_far, x):
        last = F.try_element_at(so_far, F.lit(-1))
        longer = F.struct(last["begin"].alias("begin"), F.greatest(last["end"], x["end"]).alias("end"))
        meets = (F.size(so_far) > 0) & (last["end"] >= x["begin"])
        return F.when(meets, F.concat(F.slice(so_far, 1, F.size(so_far) - 1), F.array(longer))).otherwise(F.concat(so_far, F.array(x)))

    return F.aggregate(F.array_sort(known), F.array().cast("array<struct<begin:int,end:int>>"), join)


def open_businesses(business: DataFrame) -> DataFrame:
    """Per state and weekday, stretches of minutes with the number of businesses open throughout.

    Each business adds one at the minutes when it opens and takes one off when it closes. These
    steps are summed per state and minute, so the running count sees at most one row for each
    minute of the week, however many businesses a state has."""
    times = business.where("is_open = 1").select("state", F.explode_outer(_open_times()).alias("t"))
    edges = F.array(F.struct(F.col("t.begin").alias("minute"), F.lit(1).alias("step")), F.struct(F.col("t.end").alias("minute"), F.lit(-1).alias("step")))
    midnights = F.transform(F.sequence(F.lit(0), F.lit(6)), lambda d: F.struct((d * DAY).alias("minute"), F.lit(0).alias("step")))
    steps = times.select("state", F.explode(F.filter(edges, lambda e: e["minute"] < WEEK)).alias("e"))
    steps = steps.unionByName(times.select("state").distinct().select("state", F.explode(midnights).alias("e")))
    week = Window.partitionBy("state").orderBy("minute")
    counted = (
        steps.groupBy("state", F.col("e.minute").alias("minute")).agg(F.sum("e.step").alias("step"))
        .withColumn("businesses", F.sum("step").over(week))
        .withColumn("before", F.lag("businesses").over(week))
        .where((F.col("minute") % DAY == 0) | (F.col("businesses") != F.col("before")))
        .withColumn("until", F.coalesce(F.lead("minute").over(week), F.lit(WEEK)))
    )
    day = F.expr(f"minute div {DAY}").cast("int")
    return counted.select(
        "state",
        F.element_at(F.array(*map(F.lit, WEEKDAYS)), day + 1).alias("weekday"),
        (F.col("minute") - day * DAY).alias("from_minute"),
        (F.col("until") - day * DAY).alias("to_minute"),
        "businesses",
    )

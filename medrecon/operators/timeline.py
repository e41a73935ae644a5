"""One address history without overlaps for each person."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from medrecon.operators.rollup import address_rank
from medrecon.functions import upper_collapsed

PLACE = ("line", "postalCode", "city", "country")


def address_timeline(addresses: DataFrame, people: DataFrame) -> DataFrame:
    """``patient_id, valid_from, valid_to`` and the address of each unbroken run of days.

    Takes resolved cleaned address rows, and the people whose history is wanted.  A row holds from
    ``date_debut`` to ``date_fin``, both included, or for good.  On each day the holding row that
    began last counts, of several the first by rank and content.

    An open-ended row that begins later hides earlier ones for good, so every row is cut there.  What
    is left is compared year by year with the days on which something begins or ends.
    """
    day = lambda c: F.unix_date(F.to_date(c))
    rows = addresses.where("patient_id is not null and date_debut <= coalesce(date_fin, date_debut)").select(
        "patient_id",
        day("date_debut").alias("begin"),
        day("date_fin").alias("end"),
        F.struct(
            address_rank(F.col("type_adresse")).alias("rank"),
            upper_collapsed(F.col("ligne_adresse")).alias("line"),
            F.col("code_postal").alias("postalCode"),
            F.col("ville").alias("city"),
            F.col("pays").alias("country"),
        ).alias("place"),
    )
    rows = rows.groupBy("patient_id", "begin", "end").agg(F.min("place").alias("place"))
    rows = rows.join(people.select("patient_id").distinct(), "patient_id", "left_semi")
    later = Window.partitionBy("patient_id").orderBy("begin").rangeBetween(1, Window.unboundedFollowing)
    hidden = F.min(F.when(F.col("end").isNull(), F.col("begin"))).over(later)
    rows = rows.withColumn("stop", F.least(F.col("end") + 1, hidden))  # first day on which it is over

    edges = rows.select("patient_id", F.explode(F.array("begin", "stop")).alias("day")).where("day is not null").distinct()
    # Beyond the last edge of all nothing changes, so rows without a stop need no later years.
    last = F.max("day").over(Window.partitionBy("patient_id"))
    year = lambda c: F.floor(c / 366).cast("int")
    edges = edges.withColumn("last", last)
    spans = rows.join(edges.select("patient_id", "last").distinct(), "patient_id").select(
        "patient_id", "begin", "stop", "place",
        F.explode(F.sequence(year(F.col("begin")), year(F.coalesce("stop", "last")))).alias("year"),
    )
    holds = F.expr("e.patient_id = s.patient_id and e.year = s.year and e.day >= s.begin and (s.stop is null or e.day < s.stop)")
    first = F.struct((-F.col("s.begin")).alias("begin"), "s.place")
    on_day = (
        edges.withColumn("year", year(F.col("day"))).alias("e")
        .join(spans.alias("s"), holds, "left")
        .groupBy("e.patient_id", "e.day")
        .agg(F.min(F.when(F.col("s.begin").isNotNull(), first))["place"].alias("place"))
    )
    shown = F.when(F.col("place").isNotNull(), F.struct(*[F.col("place")[c].alias(c) for c in PLACE]))
    line = Window.partitionBy("patient_id").orderBy("day")
    states = on_day.select("patient_id", "day", shown.alias("place"))
    changes = states.withColumn("old", F.lag("place").over(line)).where(~F.col("place").eqNullSafe(F.col("old")))
    periods = changes.withColumn("next", F.lead("day").over(line)).where("place is not null")
    date = lambda c: F.date_format(F.date_from_unix_date(c), "yyyy-MM-dd")
    return periods.select("patient_id", date(F.col("day")).alias("valid_from"), date(F.col("next") - 1).alias("valid_to"), "place.*")

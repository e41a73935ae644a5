"""Population analytics over the consolidated master table and the resolved feeds."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medrecon.operators.rollup import ADDRESS_FIELDS


def patient_summary_counts(consolidated: DataFrame) -> DataFrame:
    """Headline totals: documents, genders, inactive, opted out, addresses by use."""
    addr = F.coalesce(F.col("address"), F.array())

    def n_use(use: str):
        return F.size(F.filter(addr, lambda a: a["use"] == use))

    return consolidated.agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_if(F.col("sexe") == "H").alias("male"),
        F.count_if(F.col("sexe") == "F").alias("female"),
        F.count_if(~F.col("sexe").isin("H", "F") | F.col("sexe").isNull()).alias("unknown"),
        F.count_if(~F.col("active")).alias("inactive"),
        F.count_if(F.col("hasOpposition")).alias("opted_out"),
        F.coalesce(F.sum(F.size(addr)), F.lit(0)).cast("long").alias("addresses"),
        F.coalesce(F.sum(n_use("home")), F.lit(0)).cast("long").alias("home_addresses"),
        F.coalesce(F.sum(n_use("old")), F.lit(0)).cast("long").alias("old_addresses"),
    )


def current_address(consolidated: DataFrame) -> DataFrame:
    """Each person's preferred address: the first entry of the ordered list."""
    first = F.col("address")[0]
    return consolidated.where(F.col("address").isNotNull()).select(
        "patient_id", *[first[f].alias(f) for f in ADDRESS_FIELDS]
    )


def patients_per_city(current: DataFrame) -> DataFrame:
    """People per city of their preferred address (a null city is one group)."""
    return current.groupBy("city").agg(F.count(F.lit(1)).alias("persons"))


def age_band_counts(consolidated: DataFrame, on_date: str = "2026-01-01") -> DataFrame:
    """Living people by ten-year age band on ``on_date``.

    Age is full years completed; ``100+`` gathers the oldest, ``unknown`` has no birth date
    and ``future`` a birth date after ``on_date``.
    """
    birth = F.to_date(F.col("date_naissance"))
    ref = F.to_date(F.lit(on_date))
    had_birthday = (F.month(birth) < F.month(ref)) | (
        (F.month(birth) == F.month(ref)) & (F.dayofmonth(birth) <= F.dayofmonth(ref))
    )
    age = F.year(ref) - F.year(birth) - F.when(had_birthday, 0).otherwise(1)
    lower = (F.floor(age / 10) * 10).cast("int")
    band = (
        F.when(birth.isNull(), F.lit("unknown"))
        .when(birth > ref, F.lit("future"))
        .when(age >= 100, F.lit("100+"))
        .otherwise(F.concat(lower.cast("string"), F.lit("-"), (lower + 9).cast("string")))
    )
    return (
        consolidated.where(F.col("active"))
        .groupBy(band.alias("band"))
        .agg(F.count(F.lit(1)).alias("persons"))
    )


def deaths_by_year(consolidated: DataFrame) -> DataFrame:
    """Deceased people per calendar year of death."""
    return (
        consolidated.where(F.col("date_deces").isNotNull())
        .groupBy(F.year(F.to_date(F.col("date_deces"))).cast("int").alias("death_year"))
        .agg(F.count(F.lit(1)).alias("persons"))
    )


def shared_addresses(consolidated: DataFrame) -> DataFrame:
    """(line, postcode, city) triples held by at least two people, e.g. shelters.

    People are deduplicated per triple before counting; a placeholder address held by a
    large share of people is pre-aggregated map-side like any other.
    """
    entries = consolidated.select("patient_id", F.explode("address").alias("a")).select(
        "patient_id", "a.line", "a.postalCode", "a.city"
    )
    return (
        entries.where(F.col("patient_id").isNotNull())
        .groupBy("line", "postalCode", "city")
        .agg(F.count_distinct("patient_id").alias("persons"))
        .where(F.col("persons") >= 2)
    )


def survivor_conflicts(resolved_patients: DataFrame, consolidated: DataFrame) -> DataFrame:
    """Documented people whose records disagree on surname, birth date, sex or death date.

    Distinct values are counted per person and field first (the partial aggregation absorbs
    a person with very many records); only the per-person counts meet the documented people.
    """
    fields = ("nom_naissance", "date_naissance", "sexe", "date_deces")
    values = resolved_patients.select(
        "patient_id",
        F.explode(
            F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in fields])
        ).alias("e"),
    ).select("patient_id", "e.field", "e.value")
    counts = (
        values.where(F.col("value").isNotNull())
        .groupBy("patient_id", "field")
        .agg(F.count_distinct("value").alias("distinct_values"))
        .where(F.col("distinct_values") >= 2)
    )
    ids = consolidated.select(F.col("patient_id").alias("pid"))
    return counts.join(ids, counts["patient_id"].eqNullSafe(ids["pid"]), "left_semi")


def opt_out_conflicts(resolved_opt_outs: DataFrame) -> DataFrame:
    """People with both a yes and a no research decision on record."""
    return (
        resolved_opt_outs.where(F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(
            F.count_if(F.col("opposition") == "O").alias("yes_rows"),
            F.count_if(F.col("opposition") == "N").alias("no_rows"),
        )
        .where((F.col("yes_rows") > 0) & (F.col("no_rows") > 0))
    )


def activity_after_death(
    consolidated: DataFrame, resolved_opt_outs: DataFrame, resolved_addresses: DataFrame
) -> DataFrame:
    """Opt-out decisions and addresses dated after the person's documented death.

    Rows are first counted per person, feed and date, so a person with very many rows
    reaches the join with the deceased as one row per distinct date.
    """
    deaths = consolidated.where(
        F.col("date_deces").isNotNull() & F.col("patient_id").isNotNull()
    ).select("patient_id", "date_deces")
    o = resolved_opt_outs.select(
        "patient_id", F.col("date_recueil").alias("d"), F.lit("opt_outs").alias("feed")
    )
    a = resolved_addresses.select(
        "patient_id", F.col("date_debut").alias("d"), F.lit("addresses").alias("feed")
    )
    per_date = (
        o.unionByName(a)
        .where(F.col("d").isNotNull() & F.col("patient_id").isNotNull())
        .groupBy("patient_id", "feed", "d")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_date.join(deaths, "patient_id")
        .where(F.col("d") > F.col("date_deces"))
        .groupBy("patient_id", "feed")
        .agg(F.sum("n").cast("long").alias("rows"))
    )


def site_contribution(tagged: DataFrame) -> DataFrame:
    """Rows and distinct people per site and feed.

    ``tagged`` holds ``site, feed, patient_id, rows`` (see ``Layers.tagged_rows``).
    """
    return tagged.groupBy("site", "feed").agg(
        F.sum("rows").cast("long").alias("rows"), F.count_distinct("patient_id").alias("persons")
    )


def approx_distinct_persons_per_site(
    rows: DataFrame, deliveries: DataFrame, log2_registers: int = 14
) -> DataFrame:
    """Estimated distinct people per site with HyperLogLog sketches (relative error about
    ``1.04 / sqrt(2 ** log2_registers)``, by default 0.8%).

    Rows with ``delivery_id, patient_id`` are sketched per delivery where they are read; only
    sketches are shuffled, joined with the deliveries' sites and merged.
    """
    per_delivery = rows.groupBy("delivery_id").agg(
        F.hll_sketch_agg("patient_id", log2_registers).alias("sketch")
    )
    per_site = per_delivery.join(deliveries.select("delivery_id", "site"), "delivery_id", "left")
    return per_site.groupBy("site").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("approx_persons")
    )


def approx_birth_year_quantiles(
    consolidated: DataFrame, quantiles=(0.25, 0.5, 0.75), accuracy: int = 10000
) -> DataFrame:
    """Birth-year quartiles from a mergeable quantile summary (rank error 1/accuracy)."""
    years = consolidated.where(F.col("date_naissance").isNotNull()).select(
        F.year(F.to_date(F.col("date_naissance"))).alias("y")
    )
    est = years.agg(
        F.percentile_approx("y", list(quantiles), accuracy).alias("v")
    )
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return est.select(F.explode(F.arrays_zip(qs.alias("q"), F.col("v"))).alias("e")).select(
        F.col("e.q").cast("double").alias("quantile"),
        F.col("e.v").cast("int").alias("birth_year"),
    ).where(F.col("birth_year").isNotNull())


def approx_top_cities(
    current: DataFrame,
    min_share: float = 0.0075,
    max_items_tracked: int = 10000,
) -> DataFrame:
    """Cities holding at least ``min_share`` of documented people, from a frequent-items
    sketch built in one bounded-memory aggregation.

    The sketch tracks ``max_items_tracked`` items, which bounds the count error to a small
    fraction of the total; the reported list holds every item that can reach ``min_share``.
    """
    k = int(1 / min_share) + 1
    sketch = current.where(F.col("city").isNotNull()).agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k(city, {k}, {max_items_tracked})").alias("top"),
    )
    return (
        sketch.select("n", F.explode("top").alias("t"))
        .where(F.col("t.count") >= F.lit(min_share) * F.col("n"))
        .select(F.col("t.item").alias("city"), F.col("t.count").cast("double").alias("approx_persons"))
    )


def daily_volume(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Rows received per feed table and calendar day of arrival."""
    out = None
    for table, df in raw.items():
        part = df.groupBy(F.to_date(F.col("received_at")).alias("day")).agg(
            F.count(F.lit(1)).alias("rows")
        ).select(F.lit(table).alias("table_name"), "day", "rows")
        out = part if out is None else out.unionByName(part)
    return out

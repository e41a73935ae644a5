"""Data-quality reports over the raw and cleaned feeds.

Every report is one or two aggregations whose partial (map-side) phase shrinks the data
before any shuffle, so a value or id carrying a large share of a feed costs no more than any
other.  Per-column checks are computed in a single pass per table and unpivoted afterwards.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medrecon.config import FEED_COLUMNS, FEED_TABLES, OPT_OUT_TOKENS, SEX_TOKENS
from medrecon.functions import code_tokens, normalize_date, parse_identifier, registry_status
from medrecon.functions.codes import token_key
from medrecon.operators import clean as C

# Only white space (including the empty string).
_BLANK = r"^[ \t\n\x0B\f\r]*$"

# How each checked raw column cleans: the cleaned value is null exactly when the raw value
# cannot be read.  Keyed by feed table, then column.
CHECKED_COLUMNS: dict[str, dict[str, str]] = {
    "patient_feed": {
        "ipp": "id", "sexe": "sex", "date_naissance": "date", "date_deces": "date",
        "date_fin_validite": "date",
    },
    "address_feed": {"ipp": "id", "date_debut": "date", "date_fin": "date"},
    "ipp_registry": {
        "ipp": "id", "ipp_principal": "id", "statut": "status", "date_modification": "date",
    },
    "optout_feed": {"ipp": "id", "opposition": "opt_out", "date_recueil": "date"},
}

CLEANERS = {
    "patient_feed": C.clean_patients,
    "address_feed": C.clean_addresses,
    "ipp_registry": C.clean_registry,
    "optout_feed": C.clean_opt_outs,
}


def cleaned_value(kind: str, c: Column) -> Column:
    """The cleaned form of a raw value of the given kind."""
    if kind == "id":
        return parse_identifier(c)
    if kind == "date":
        return normalize_date(c)
    if kind == "sex":
        return code_tokens(c, SEX_TOKENS)
    if kind == "opt_out":
        return code_tokens(c, OPT_OUT_TOKENS)
    if kind == "status":
        return registry_status(c)
    raise ValueError(kind)


def unreadable(kind: str, c: Column) -> Column:
    """True when a non-null raw value cleans to null."""
    return c.isNotNull() & cleaned_value(kind, c).isNull()


def _stack(pairs: Sequence[tuple[str, Column]], key: str, value: str) -> Column:
    """An array of (key, value) structs to explode: a narrow unpivot."""
    return F.array(*[F.struct(F.lit(k).alias(key), v.alias(value)) for k, v in pairs])


def layer_row_counts(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Rows per feed before and after cleaning; cleaning is a projection, so they must agree.

    ``raw`` maps feed table names to their DataFrames.  Each side is counted by its own
    global aggregate; the two one-row results are combined by a union and a tiny aggregate
    rather than a key-less join.
    """
    labels = {
        "patient_feed": "patients", "address_feed": "addresses",
        "ipp_registry": "registry", "optout_feed": "opt_outs",
    }
    parts = None
    for table, df in raw.items():
        for side, frame in (("raw", df), ("cleaned", CLEANERS[table](df))):
            part = frame.agg(F.count(F.lit(1)).alias("n")).select(
                F.lit(labels[table]).alias("feed"), F.lit(side).alias("side"), "n"
            )
            parts = part if parts is None else parts.unionByName(part)
    out = parts.groupBy("feed").agg(
        F.sum(F.when(F.col("side") == "raw", F.col("n"))).cast("long").alias("raw_rows"),
        F.sum(F.when(F.col("side") == "cleaned", F.col("n"))).cast("long").alias("cleaned_rows"),
    )
    return out.select(
        "feed", "raw_rows", "cleaned_rows", (F.col("raw_rows") == F.col("cleaned_rows")).alias("equal")
    )


def null_profile(table: str, raw: DataFrame) -> DataFrame:
    """Missing values per column of one feed table, raw and cleaned, in one scan.

    The cleaning expressions are evaluated inside the same aggregation as the raw checks, so
    the table is read once.  ``null_cleaned`` is null for columns cleaning drops and repeats
    the raw count for columns it leaves unchanged.
    """
    columns = [c for c in raw.columns if c not in C.DELIVERY_COLUMNS]
    cleaned = {c: _clean_expr(table, c) for c in columns}
    aggs = [F.count(F.lit(1)).alias("rows")]
    entries = []
    for i, c in enumerate(columns):
        col = F.col(c)
        aggs.append(F.sum(col.isNull().cast("long")).alias(f"n{i}"))
        aggs.append(F.sum((col.isNotNull() & col.rlike(_BLANK)).cast("long")).alias(f"b{i}"))
        if cleaned[c] is not None:
            aggs.append(F.sum(cleaned[c].isNull().cast("long")).alias(f"c{i}"))
            null_cleaned = F.col(f"c{i}")
        else:
            null_cleaned = F.lit(None).cast("long")
        entries.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.coalesce(F.col(f"n{i}"), F.lit(0)).alias("null_raw"),
                F.coalesce(F.col(f"b{i}"), F.lit(0)).alias("blank_raw"),
                (F.coalesce(null_cleaned, F.lit(0)) if cleaned[c] is not None else null_cleaned)
                .alias("null_cleaned"),
            )
        )
    totals = raw.agg(*aggs)
    return totals.select(F.col("rows"), F.explode(F.array(*entries)).alias("e")).select(
        F.lit(table).alias("table_name"),
        F.col("e.column_name").alias("column_name"),
        F.col("rows"),
        F.col("e.null_raw").alias("null_raw"),
        F.col("e.blank_raw").alias("blank_raw"),
        F.col("e.null_cleaned").alias("null_cleaned"),
    )


def _clean_expr(table: str, column: str) -> Column | None:
    """The cleaning expression of one raw column, or None when cleaning drops it."""
    from medrecon.functions import parse_given_names, upper_collapsed, upper_trimmed

    c = F.col(column)
    kinds = CHECKED_COLUMNS[table]
    if column in kinds:
        return cleaned_value(kinds[column], c)
    if column in ("nom_naissance", "nom_usuel", "ville"):
        return upper_collapsed(c)
    if column == "pays":
        return upper_trimmed(c)
    if column == "prenoms":
        return parse_given_names(c)
    if column in ("ligne_adresse", "code_postal", "type_adresse"):
        return c
    return None


def unparsed_values(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Every non-null raw value that cleaning turns into null, with its frequency."""
    out = None
    for table, kinds in CHECKED_COLUMNS.items():
        df = raw[table]
        pairs = [(c, F.when(unreadable(k, F.col(c)), F.col(c))) for c, k in kinds.items()]
        part = (
            df.select(F.explode(_stack(pairs, "column_name", "raw_value")).alias("e"))
            .where(F.col("e.raw_value").isNotNull())
            .select(F.lit(table).alias("table_name"), "e.column_name", "e.raw_value")
        )
        out = part if out is None else out.unionByName(part)
    return out.groupBy("table_name", "column_name", "raw_value").agg(
        F.count(F.lit(1)).alias("rows")
    )


def bad_id_reason(raw_ipp: Column) -> Column:
    """``missing`` for null or white-space-only ids, ``malformed`` for other unreadable ids,
    null for good ids."""
    return F.when(parse_identifier(raw_ipp).isNotNull(), F.lit(None).cast("string")).when(
        raw_ipp.isNull() | raw_ipp.rlike(_BLANK), "missing"
    ).otherwise("malformed")


def split_bad_ids(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Splits a raw feed into (quarantined rows with a ``reason``, identifiable rows)."""
    reason = bad_id_reason(F.col("ipp"))
    bad = df.where(reason.isNotNull()).withColumn("reason", reason)
    good = df.where(reason.isNull())
    return bad, good


def quarantine_bad_ids(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Rows whose identifier is missing or malformed, per feed table."""
    out = None
    for table, df in raw.items():
        bad, _ = split_bad_ids(df)
        part = bad.select(
            F.lit(table).alias("table_name"),
            F.col("ipp").alias("raw_ipp"),
            "reason",
            "delivery_id",
        )
        out = part if out is None else out.unionByName(part)
    return out


def _flags(pairs: Sequence[tuple[str, Column]]) -> Column:
    return F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in pairs]), lambda x: x.isNotNull()
    )


def date_coherence_anomalies(patients: DataFrame, addresses: DataFrame) -> DataFrame:
    """Cleaned rows whose dates contradict each other or lie after their delivery."""
    received = F.date_format(F.col("received_at"), "yyyy-MM-dd")
    p = patients.select(
        F.lit("patient_feed").alias("table_name"),
        "ipp",
        "delivery_id",
        F.explode(
            _flags(
                [
                    ("death_before_birth", F.col("date_deces") < F.col("date_naissance")),
                    ("birth_after_receipt", F.col("date_naissance") > received),
                    ("death_after_receipt", F.col("date_deces") > received),
                ]
            )
        ).alias("anomaly"),
    )
    a = addresses.select(
        F.lit("address_feed").alias("table_name"),
        "ipp",
        "delivery_id",
        F.explode(_flags([("end_before_start", F.col("date_fin") < F.col("date_debut"))])).alias(
            "anomaly"
        ),
    )
    return p.unionByName(a)


def exact_duplicate_rows(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Exactly repeated rows per feed table (all columns, nulls equal to nulls)."""
    out = None
    for table, df in raw.items():
        counts = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        part = counts.agg(
            F.coalesce(F.sum((F.col("n") > 1).cast("long")), F.lit(0)).alias("groups"),
            F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("surplus_rows"),
        ).select(F.lit(table).alias("table_name"), "groups", "surplus_rows")
        out = part if out is None else out.unionByName(part)
    return out


def registry_anomalies(raw_registry: DataFrame) -> DataFrame:
    """Structural problems of the identifier registry, one row per (ipp, anomaly)."""
    reg = raw_registry.select(
        parse_identifier(F.col("ipp")).alias("ipp"),
        registry_status(F.col("statut")).alias("statut"),
        F.col("statut").alias("raw_statut"),
        parse_identifier(F.col("ipp_principal")).alias("ipp_principal"),
    ).withColumn("is_deprecated", F.col("statut").eqNullSafe("DEPRECIE"))
    reg = reg.where(F.col("ipp").isNotNull())

    # Per registered id: whether any of its rows is retired or points elsewhere, and how
    # many distinct (status, target) versions it has.  Both are plain aggregations.
    per_id = reg.groupBy("ipp").agg(
        F.bool_or(
            F.col("is_deprecated")
            | (F.col("ipp_principal").isNotNull() & (F.col("ipp_principal") != F.col("ipp")))
        ).alias("moves_on"),
    )
    versions = (
        reg.select("ipp", "statut", "ipp_principal")
        .distinct()
        .groupBy("ipp")
        .agg(F.count(F.lit(1)).alias("versions"))
    )
    targets = per_id.select(F.col("ipp").alias("t_ipp"), F.col("moves_on").alias("t_moves_on"))
    rows = reg.join(targets, reg["ipp_principal"] == targets["t_ipp"], "left").join(
        versions, "ipp"
    )
    has_target = F.col("ipp_principal").isNotNull()
    differs = has_target & (F.col("ipp_principal") != F.col("ipp"))
    flags = _flags(
        [
            ("retired_without_target", F.col("is_deprecated") & ~has_target),
            ("target_unregistered", has_target & F.col("t_ipp").isNull()),
            ("chained_target", differs & F.coalesce(F.col("t_moves_on"), F.lit(False))),
            ("self_target", has_target & (F.col("ipp_principal") == F.col("ipp"))),
            ("active_with_target", ~F.col("is_deprecated") & differs),
            ("conflicting_rows", F.col("versions") > 1),
            ("unreadable_status", F.col("statut").isNull() & F.col("raw_statut").isNotNull()),
        ]
    )
    return rows.select("ipp", F.explode(flags).alias("anomaly")).distinct()


def validate_headers(headers: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Header check of every raw file: expected columns missing and unexpected ones present.

    ``headers`` has ``file_name, delivery_id, names``.  The expected layouts come from
    :data:`medrecon.config.FEED_COLUMNS`; a file whose delivery is unknown has no expected
    layout, so every name is extra and nothing is missing.
    """
    expected = F.create_map(
        *[x for feed, cols in FEED_COLUMNS.items() for x in (F.lit(feed), F.array(*map(F.lit, cols)))]
    )
    files = deliveries.select("delivery_id", "file_name", "feed")
    joined = headers.join(files, ["delivery_id", "file_name"], "left")
    want = F.coalesce(expected[F.col("feed")], F.array().cast("array<string>"))
    missing = F.array_sort(F.array_except(want, F.col("names")))
    extra = F.array_sort(F.array_except(F.col("names"), want))
    return joined.select(
        "file_name",
        "feed",
        missing.alias("missing"),
        extra.alias("extra"),
        (F.size(missing) == 0).alias("valid"),
    )


def fhir_document_checks(documents: DataFrame) -> DataFrame:
    """Documents breaking basic FHIR R4 rules, per rule (zero counts included).

    Rules are evaluated on the serialised JSON, so they check what consumers receive.
    """
    schema = (
        "struct<id:string,active:boolean,gender:string,deceasedDateTime:string,"
        "name:array<struct<family:string,given:array<string>>>,"
        "address:array<struct<line:string>>>"
    )
    doc = F.from_json(F.col("json"), schema)
    # Read as text, any line comes back non-null; read as an array, a line written as a
    # string comes back null.  The pair tells the two forms apart exactly.
    as_arrays = F.from_json(
        F.col("json"), "struct<address:array<struct<line:array<string>>>>"
    )["address"]
    pairs = F.arrays_zip(
        F.coalesce(doc["address"], F.array().cast("array<struct<line:string>>")).alias("t"),
        F.coalesce(as_arrays, F.array().cast("array<struct<line:array<string>>>")).alias("a"),
    )
    line_is_string = F.exists(
        pairs, lambda p: p["t"]["line"].isNotNull() & p["a"]["line"].isNull()
    )
    family = doc["name"][0]["family"]
    rules = [
        ("missing_id", doc["id"].isNull()),
        ("empty_family", family == ""),
        ("unknown_gender", doc["gender"] == "unknown"),
        ("deceased_but_active", doc["deceasedDateTime"].isNotNull() & doc["active"]),
        ("address_line_not_array", line_is_string),
        ("given_placeholder", F.to_json(doc["name"][0]["given"]) == '["UNKNOWN"]'),
    ]
    counts = documents.agg(
        *[F.sum(F.coalesce(cond, F.lit(False)).cast("long")).alias(n) for n, cond in rules]
    )
    return counts.select(
        F.explode(_stack([(n, F.coalesce(F.col(n), F.lit(0))) for n, _ in rules], "rule", "documents"))
        .alias("e")
    ).select("e.rule", "e.documents")


def heavy_identifiers(raw: Mapping[str, DataFrame], min_share: float = 0.005) -> DataFrame:
    """Raw identifiers carrying at least ``min_share`` of a feed table's rows.

    The table size is a scalar subquery, so no row-level data goes through the driver and
    nothing is cross-joined.
    """
    out = None
    for table, df in raw.items():
        total = df.select(F.count(F.lit(1))).scalar()
        counts = (
            df.where(F.col("ipp").isNotNull())
            .groupBy(F.col("ipp").alias("raw_ipp"))
            .agg(F.count(F.lit(1)).alias("rows"))
        )
        part = counts.where(F.col("rows") >= F.lit(min_share) * total).select(
            F.lit(table).alias("table_name"),
            "raw_ipp",
            "rows",
            (F.col("rows") / total).cast("double").alias("share"),
        )
        out = part if out is None else out.unionByName(part)
    return out


# Vocabulary name -> (feed table, raw column, compare trimmed lower-case keys).
VOCABULARY_COLUMNS: dict[str, tuple[str, str, bool]] = {
    "sexe": ("patient_feed", "sexe", True),
    "statut": ("ipp_registry", "statut", True),
    "opposition": ("optout_feed", "opposition", True),
    "type_adresse": ("address_feed", "type_adresse", False),
}


def code_vocabulary_report(raw: Mapping[str, DataFrame], code_map: DataFrame) -> DataFrame:
    """Every distinct raw coded token, its code through the vocabulary table, and frequency.

    Tokens are counted first (partial aggregation), then matched against ``code_map``, a
    fixed-size vocabulary table, so the join is small whatever the feed volume.  A status
    without an exact match is active when it contains the active fragment, as in cleaning.
    """
    out = None
    for vocab, (table, column, keyed) in VOCABULARY_COLUMNS.items():
        df = raw[table]
        part = (
            df.where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("raw_value"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(
                F.lit(vocab).alias("vocabulary"),
                "raw_value",
                (token_key(F.col("raw_value")) if keyed else F.col("raw_value")).alias("key"),
                "rows",
            )
        )
        out = part if out is None else out.unionByName(part)
    vocab_table = code_map.select(
        F.col("vocabulary").alias("v"), F.col("raw_value").alias("k"), F.col("code")
    ).dropDuplicates(["v", "k"])
    joined = out.join(
        vocab_table,
        (out["vocabulary"] == vocab_table["v"]) & (out["key"] == vocab_table["k"]),
        "left",
    )
    code = F.when(F.col("code").isNotNull(), F.col("code")).when(
        (F.col("vocabulary") == "statut") & F.lower(F.col("raw_value")).contains("actif"),
        F.lit("ACTIF"),
    )
    return joined.select("vocabulary", "raw_value", code.alias("code"), "rows")


def site_quality_scorecard(raw: Mapping[str, DataFrame], deliveries: DataFrame) -> DataFrame:
    """Per sending site: rows, unreadable ids, dates and codes, and exact repeats.

    Every measure is first summed per delivery: a row's identity includes its delivery, so
    exact repeats never span deliveries and the per-delivery surplus adds up to the site's.
    Only the per-delivery sums (one row per delivery and table) meet the deliveries table.
    """
    code_kinds = {"sex", "status", "opt_out"}
    per_delivery = None
    for table, df in raw.items():
        kinds = CHECKED_COLUMNS[table]
        bad_dates = [unreadable(k, F.col(c)).cast("long") for c, k in kinds.items() if k == "date"]
        bad_codes = [
            unreadable(k, F.col(c)).cast("long") for c, k in kinds.items() if k in code_kinds
        ]
        measures = df.select(
            "delivery_id",
            parse_identifier(F.col("ipp")).isNull().cast("long").alias("bad_id"),
            (sum(bad_dates[1:], bad_dates[0]) if bad_dates else F.lit(0)).cast("long").alias("bad_dates"),
            (sum(bad_codes[1:], bad_codes[0]) if bad_codes else F.lit(0)).cast("long").alias("bad_codes"),
        ).groupBy("delivery_id").agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum("bad_id").alias("bad_id_rows"),
            F.sum("bad_dates").alias("bad_date_values"),
            F.sum("bad_codes").alias("unknown_code_values"),
            F.lit(0).cast("long").alias("surplus_rows"),
        )
        repeats = (
            df.groupBy(*df.columns)
            .agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1)
            .groupBy("delivery_id")
            .agg(
                F.lit(0).cast("long").alias("rows"),
                F.lit(0).cast("long").alias("bad_id_rows"),
                F.lit(0).cast("long").alias("bad_date_values"),
                F.lit(0).cast("long").alias("unknown_code_values"),
                F.sum(F.col("n") - 1).alias("surplus_rows"),
            )
        )
        for part in (measures, repeats):
            per_delivery = part if per_delivery is None else per_delivery.unionByName(part)
    d = deliveries.select("delivery_id", "site")
    measures = ["rows", "bad_id_rows", "bad_date_values", "unknown_code_values", "surplus_rows"]
    return (
        per_delivery.join(d, "delivery_id", "left")
        .groupBy("site")
        .agg(*[F.sum(m).cast("long").alias(m) for m in measures])
    )


def delivery_reconciliation(
    raw: Mapping[str, DataFrame], deliveries: DataFrame, raw_file_records: DataFrame
) -> DataFrame:
    """Announced against received record counts per delivery.

    ``raw_file_records`` holds ``file_name, delivery_id, records`` for files stored as raw
    lines.  Parsed deliveries are counted in their feed's table; counts are aggregated per
    delivery before joining, so the join is one row per delivery on each side.
    """
    parsed = None
    for feed, table in FEED_TABLES.items():
        part = (
            raw[table]
            .groupBy("delivery_id")
            .agg(F.count(F.lit(1)).alias("n"))
            .select(F.lit(feed).alias("feed"), "delivery_id", "n")
        )
        parsed = part if parsed is None else parsed.unionByName(part)
    files = raw_file_records.select(
        "delivery_id", "file_name", F.col("records").alias("raw_n")
    )
    d = deliveries.join(parsed, ["feed", "delivery_id"], "left").join(
        files, ["delivery_id", "file_name"], "left"
    )
    actual = (
        F.when(F.col("stored_as") == "parsed", F.coalesce(F.col("n"), F.lit(0)))
        .when(F.col("stored_as") == "raw_lines", F.coalesce(F.col("raw_n"), F.lit(0)))
        .otherwise(F.lit(0))
        .cast("long")
    )
    return d.select(
        "delivery_id",
        "feed",
        "site",
        "declared_rows",
        actual.alias("actual_rows"),
        (F.col("declared_rows") == actual).alias("matches"),
    )


# Delivery ids per block of the suffix scan in late_deliveries; ids are unique, so this
# bounds the rows of every window partition.
DELIVERY_BLOCK = 4096


def late_deliveries(deliveries: DataFrame, block: int = DELIVERY_BLOCK) -> DataFrame:
    """Deliveries received after a later-numbered delivery of the same feed and form.

    For each delivery this needs the earliest arrival among higher ids of its group, a
    suffix minimum.  Ids are cut into blocks of ``block`` consecutive values: a window
    inside each block gives the minimum over later ids of the same block, and a window over
    the per-block minima (one row per block) gives the minimum over later blocks.
    """
    from pyspark.sql import Window

    group = ["feed", "stored_as"]
    d = deliveries.select(
        *group, "delivery_id", "received_at",
        F.floor(F.col("delivery_id") / F.lit(block)).alias("_block"),
    )
    in_block = (
        Window.partitionBy(*group, "_block")
        .orderBy(F.col("delivery_id").desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    d = d.withColumn("_later_here", F.min("received_at").over(in_block))
    blocks = d.groupBy(*group, "_block").agg(F.min("received_at").alias("_block_min"))
    later_blocks = (
        Window.partitionBy(*group)
        .orderBy(F.col("_block").desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    blocks = blocks.select(
        *group, "_block", F.min("_block_min").over(later_blocks).alias("_later_blocks")
    )
    joined = d.join(blocks, [*group, "_block"])
    first_later = F.least(F.col("_later_here"), F.col("_later_blocks"))
    return joined.where(first_later < F.col("received_at")).select(
        "delivery_id",
        "feed",
        F.timestamp_diff("SECOND", first_later, F.col("received_at")).cast("long").alias("late_by_seconds"),
    )

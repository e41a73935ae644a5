"""FHIR R4 Patient documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medrecon.config import ExportOptions


def map_gender(sex: Column) -> Column:
    """``H`` to ``male``, ``F`` to ``female``, anything else to ``unknown``."""
    return F.when(sex == "H", "male").when(sex == "F", "female").otherwise("unknown")


def _address(addresses: Column, line_as_array: bool) -> Column:
    if not line_as_array:
        return addresses
    return F.transform(
        addresses,
        lambda a: F.struct(
            F.when(a["line"].isNotNull(), F.array(a["line"])).alias("line"),
            a["postalCode"].alias("postalCode"),
            a["city"].alias("city"),
            a["country"].alias("country"),
            a["use"].alias("use"),
        ),
    )


def patient_resource(options: ExportOptions = ExportOptions()) -> Column:
    """The Patient resource of a consolidated row as a struct, keys in document order.

    Null values are left null so that serialisation omits them; the opt-out extension is
    present only for opted-out people.
    """
    pid = F.col("patient_id").cast("string")
    return F.struct(
        F.lit("Patient").alias("resourceType"),
        pid.alias("id"),
        F.struct(
            F.lit("generated").alias("status"), F.lit(options.narrative_div).alias("div")
        ).alias("text"),
        F.array(
            F.struct(
                F.lit("usual").alias("use"),
                F.lit(options.identifier_system).alias("system"),
                pid.alias("value"),
            )
        ).alias("identifier"),
        F.col("active"),
        F.array(
            F.struct(
                F.lit("official").alias("use"),
                F.col("nom_naissance").alias("family"),
                F.col("prenoms").alias("given"),
            )
        ).alias("name"),
        map_gender(F.col("sexe")).alias("gender"),
        F.col("date_naissance").alias("birthDate"),
        F.col("date_deces").alias("deceasedDateTime"),
        _address(F.col("address"), options.line_as_array).alias("address"),
        F.when(
            F.col("hasOpposition"),
            F.array(
                F.struct(
                    F.lit(options.opt_out_extension_url).alias("url"),
                    F.lit(True).alias("valueBoolean"),
                )
            ),
        ).alias("extension"),
    )


def serialize(resource: Column) -> Column:
    """Compact JSON: key order kept, null fields omitted at every depth, non-ASCII as is."""
    return F.to_json(resource, {"ignoreNullFields": "true"})


def patient_documents(
    consolidated: DataFrame, options: ExportOptions = ExportOptions(), keep_id: bool = False
) -> DataFrame:
    """One ``json`` document per consolidated row (plus ``patient_id`` when ``keep_id``)."""
    doc = serialize(patient_resource(options)).alias("json")
    return consolidated.select("patient_id", doc) if keep_id else consolidated.select(doc)


def changed_documents(before: DataFrame, after: DataFrame) -> DataFrame:
    """``patient_id, before, after`` of every person whose document (``patient_id, json``) differs
    or exists on one side only, where the other is null.  A null id is a value like any other."""
    a, b = before.toDF("a_id", "before"), after.toDF("b_id", "after")
    both = a.join(b, a["a_id"].eqNullSafe(b["b_id"]), "full_outer")
    return both.where(~F.col("before").eqNullSafe(F.col("after"))).select(
        F.coalesce("a_id", "b_id").alias("patient_id"), "before", "after"
    )


def document_errors() -> Column:
    """Faulty elements of a consolidated row's document, each once, ascending.

    ``id`` if it has none; a name or address element if any of its values is blank.  Absent
    optional elements are no error.
    """
    blank = lambda value: value.rlike(r"^[ \t\r\n]*$")
    in_address = lambda field: F.exists("address", lambda a: F.coalesce(blank(a[field]), F.lit(False)))
    faults = {
        "city": in_address("city"),
        "country": in_address("country"),
        "family": blank(F.col("nom_naissance")),
        "given": F.exists("prenoms", lambda name: F.coalesce(blank(name), F.lit(False))),
        "id": F.col("patient_id").isNull(),
        "line": in_address("line"),
        "postalCode": in_address("postalCode"),
    }
    return F.array_compact(F.array(*[F.when(found, F.lit(name)) for name, found in faults.items()]))

"""De-identified research extracts: pseudonyms, coarse values and withheld rare combinations."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medrecon.operators.fhir import map_gender

#: What an extract tells about a person, besides the pseudonym.
TRAITS = ("gender", "birth_decade", "deceased", "department")
#: Least number of people who share all traits.
LEAST_GROUP = 5


def pseudonym(identifier: Column, secret: str) -> Column:
    """HMAC-SHA-256 of an identifier's decimal text, in hexadecimal.

    It differs between people, is the same in every run under one secret and can't be computed
    without it.  The secret is part of the query plan, so event logs need the same protection.
    """
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    pad = lambda byte: F.lit(bytearray(b ^ byte for b in key))
    inner = F.unhex(F.sha2(F.concat(pad(0x36), identifier.cast("string").cast("binary")), 256))
    return F.sha2(F.concat(pad(0x5C), inner), 256)


def french_department(postcode: Column) -> Column:
    """First two characters of a five-character French postcode, Corsican ones included, else null."""
    bare = F.trim(postcode)
    return F.when(bare.rlike(r"^([0-9]{2}|2A|2B)[0-9]{3}$"), F.substring(bare, 1, 2))


def research_extract(consolidated: DataFrame, secret: str, least: int = LEAST_GROUP) -> DataFrame:
    """``pseudonym`` and ``TRAITS`` of people who may be used for research.

    Takes master-table rows; people who opted out or have no identifier are left out.  Those whose
    four traits fewer than ``least`` people share lose their department, and those who are in a
    smaller group even then are withheld.  Both steps run on one row per combination of traits,
    so a common combination costs no more than a rare one.
    """
    people = consolidated.where("patient_id is not null and not hasOpposition").select(
        pseudonym(F.col("patient_id"), secret).alias("pseudonym"),
        map_gender(F.col("sexe")).alias("gender"),
        F.expr("int(left(date_naissance, 4)) div 10 * 10").cast("int").alias("birth_decade"),
        F.col("date_deces").isNotNull().alias("deceased"),
        french_department(F.get(F.col("address"), F.lit(0))["postalCode"]).alias("department"),
    )
    name = F.to_json(F.struct(*TRAITS))  # leaves nulls out, so they are equal to each other
    groups = people.groupBy(*TRAITS).agg(F.count("*").alias("n")).withColumn("was", name)
    groups = groups.withColumn("department", F.when(F.col("n") >= least, F.col("department"))).withColumn("now", name)
    large = groups.groupBy("now").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("now")
    kept = groups.join(large, "now").select("was", F.col("department").alias("shown"))
    return people.withColumn("was", name).join(kept, "was").select("pseudonym", *TRAITS[:3], F.col("shown").alias("department"))

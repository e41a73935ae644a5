"""Reference SQL (DuckDB dialect) for the incremental and snapshot jobs."""

from __future__ import annotations

from medrecon.plans.core_sql import CONSOLIDATE_PATIENTS_SQL, EXPORT_FHIR_PATIENTS_SQL, document_json

_FEEDS = ("patient_feed", "address_feed", "ipp_registry", "optout_feed")


def received_before(sql: str, cutoff: str) -> str:
    """The same query over feed rows received before ``cutoff`` only."""
    for t in _FEEDS:
        sql = sql.replace(
            f"FROM {t}\n", f"FROM (SELECT * FROM {t} WHERE received_at < TIMESTAMP '{cutoff}')\n"
        ).replace(
            f"FROM {t})", f"FROM (SELECT * FROM {t} WHERE received_at < TIMESTAMP '{cutoff}'))"
        )
    return sql


_DOCS_WITH_IDS = (
    f"SELECT patient_id, CAST({document_json()} AS VARCHAR) AS json FROM ({CONSOLIDATE_PATIENTS_SQL})"
)

# After the refresh the live set equals a full export over every row.
INCREMENTAL_DOCUMENT_REFRESH_SQL = EXPORT_FHIR_PATIENTS_SQL

DOCUMENT_CHANGES_BETWEEN_CUTOFFS_SQL = f"""
WITH a AS ({received_before(_DOCS_WITH_IDS, '2025-01-01 00:00:00')}),
b AS ({_DOCS_WITH_IDS})
SELECT CASE WHEN a.json IS NOT NULL THEN a.patient_id ELSE b.patient_id END AS patient_id,
       CASE WHEN b.json IS NULL THEN 'removed' WHEN a.json IS NULL THEN 'added' ELSE 'changed' END
         AS change
FROM a FULL OUTER JOIN b ON a.patient_id IS NOT DISTINCT FROM b.patient_id
WHERE a.json IS DISTINCT FROM b.json
"""


def without_site(sql: str, site: str) -> str:
    """The same query over feed rows that the site didn't deliver."""
    kept = f"delivery_id IS NULL OR delivery_id NOT IN (SELECT delivery_id FROM deliveries WHERE site = '{site}')"
    for t in _FEEDS:
        for end in ("\n", ")"):
            sql = sql.replace(f"FROM {t}{end}", f"FROM (SELECT * FROM {t} WHERE {kept}){end}")
    return sql


WITHDRAW_SITE_SQL = without_site(_DOCS_WITH_IDS, "S05")

_STRICT_DOCS = f"SELECT patient_id, CAST({document_json(True)} AS VARCHAR) AS json FROM ({CONSOLIDATE_PATIENTS_SQL})"

FHIR_UPDATE_BUNDLES_SQL = f"""
WITH a AS ({received_before(_STRICT_DOCS, '2025-01-01 00:00:00')}),
b AS ({_STRICT_DOCS}),
changes AS (
  SELECT coalesce(a.patient_id, b.patient_id) AS id, b.json,
         (row_number() OVER (ORDER BY id) - 1) // 500 + 1 AS bundle_no
  FROM a FULL JOIN b ON a.patient_id = b.patient_id
  WHERE a.json IS DISTINCT FROM b.json AND coalesce(a.patient_id, b.patient_id) IS NOT NULL)
SELECT bundle_no, count(*) AS entries,
       '{{"resourceType":"Bundle","type":"transaction","entry":[' || string_agg(
         CASE WHEN json IS NULL THEN '{{"request":{{"method":"DELETE"' ELSE '{{"resource":' || json || ',"request":{{"method":"PUT"' END
         || ',"url":"Patient/' || id || '"}}}}', ',' ORDER BY id) || ']}}' AS json
FROM changes GROUP BY bundle_no
"""

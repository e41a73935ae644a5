"""Reference SQL (DuckDB dialect) for the core consolidation jobs.

Each constant states, over the raw feed tables registered as views under their own names,
what the matching job in :mod:`medrecon.plans.core` returns.  The tests run both and compare
the results; the SQL is written independently of the Spark code, directly from the rules.
"""

from __future__ import annotations

_WS = r"[ \t\n\x0B\f\r]"
_ASCII_WS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"


def ident(x: str) -> str:
    """SQL: raw identifier text to BIGINT or NULL."""
    return (
        f"(CASE WHEN regexp_matches({x}, '^{_WS}*[+-]?[0-9]+{_WS}*$') "
        f"THEN TRY_CAST(trim({x}, {_ASCII_WS}) AS BIGINT) END)"
    )


def collapsed_upper(x: str) -> str:
    """SQL: white-space runs to one space, trimmed, upper case."""
    return f"upper(trim(regexp_replace({x}, '{_WS}+', ' ', 'g'), ' '))"


def iso_date(x: str) -> str:
    """SQL: raw date text in one of the four layouts to an ISO string or NULL."""
    layouts = [
        (r"^\d{4}-\d{2}-\d{2}$", "%Y-%m-%d"),
        (r"^\d{2}/\d{2}/\d{4}$", "%d/%m/%Y"),
        (r"^\d{2}-\d{2}-\d{4}$", "%d-%m-%Y"),
        (r"^\d{4}/\d{2}/\d{2}$", "%Y/%m/%d"),
    ]
    parts = ", ".join(
        f"CASE WHEN regexp_matches({x}, '{rx}') THEN try_strptime({x}, '{fmt}') END"
        for rx, fmt in layouts
    )
    return f"strftime(coalesce({parts}), '%Y-%m-%d')"


def sex_code(x: str) -> str:
    k = f"lower(trim({x}, ' '))"
    return (
        f"(CASE WHEN {k} IN ('m','h','homme','male','1') THEN 'H' "
        f"WHEN {k} IN ('f','femme','female','2') THEN 'F' END)"
    )


def opt_out_code(x: str) -> str:
    k = f"lower(trim({x}, ' '))"
    return (
        f"(CASE WHEN {k} IN ('o','oui','true','1','opposé') THEN 'O' "
        f"WHEN {k} IN ('n','non','false','0') THEN 'N' END)"
    )


def status_code(x: str) -> str:
    k = f"lower(trim({x}, ' '))"
    return (
        f"(CASE WHEN {k} IN ('deprecie','déprécié') THEN 'DEPRECIE' "
        f"WHEN contains({k}, 'actif') THEN 'ACTIF' END)"
    )


_NAMES = (
    "list_transform(string_split(regexp_replace(prenoms, '[\\[\\]\"]', '', 'g'), ','), "
    "lambda p: array_to_string(list_transform(string_split(trim(p, ' '), '-'), "
    "lambda x: upper(substr(lower(x), 1, 1)) || substr(lower(x), 2)), '-'))"
)

CLEAN_PATIENTS_SQL = f"""
SELECT {ident('ipp')} AS ipp,
       {collapsed_upper('nom_naissance')} AS nom_naissance,
       {collapsed_upper('nom_usuel')} AS nom_usuel,
       CASE WHEN _n IS NOT NULL THEN list_filter(_n, lambda x, i: list_position(_n, x) = i) END
         AS prenoms,
       {iso_date('date_naissance')} AS date_naissance,
       {sex_code('sexe')} AS sexe,
       {iso_date('date_deces')} AS date_deces,
       {iso_date('date_fin_validite')} AS date_fin_validite,
       delivery_id, received_at
FROM (SELECT *, {_NAMES} AS _n FROM patient_feed)
"""

CLEAN_ADDRESSES_SQL = f"""
SELECT {ident('ipp')} AS ipp, ligne_adresse, code_postal,
       {collapsed_upper('ville')} AS ville, upper(trim(pays, ' ')) AS pays, type_adresse,
       {iso_date('date_debut')} AS date_debut, {iso_date('date_fin')} AS date_fin,
       delivery_id, received_at
FROM address_feed
"""

CLEAN_REGISTRY_SQL = f"""
SELECT {ident('ipp')} AS ipp, {status_code('statut')} AS statut,
       {ident('ipp_principal')} AS ipp_principal,
       {iso_date('date_modification')} AS date_modification,
       coalesce({status_code('statut')} = 'DEPRECIE', false) AS is_deprecated,
       delivery_id, received_at
FROM ipp_registry
"""

CLEAN_OPT_OUTS_SQL = f"""
SELECT {ident('ipp')} AS ipp, {opt_out_code('opposition')} AS opposition,
       {iso_date('date_recueil')} AS date_recueil, delivery_id, received_at
FROM optout_feed
"""

BUILD_CROSSWALK_SQL = f"""
SELECT ipp AS source_ipp, coalesce(ipp_principal, ipp) AS patient_id, is_deprecated
FROM ({CLEAN_REGISTRY_SQL})
"""


def _resolved(cleaned_sql: str, crosswalk_sql: str = BUILD_CROSSWALK_SQL) -> str:
    return f"""
SELECT c.*, coalesce(w.patient_id, c.ipp) AS patient_id, w.is_deprecated
FROM ({cleaned_sql}) c LEFT JOIN ({crosswalk_sql}) w ON c.ipp = w.source_ipp
"""


def resolved_patients(crosswalk_sql: str = BUILD_CROSSWALK_SQL) -> str:
    return _resolved(CLEAN_PATIENTS_SQL, crosswalk_sql)


def resolved_addresses(crosswalk_sql: str = BUILD_CROSSWALK_SQL) -> str:
    return _resolved(CLEAN_ADDRESSES_SQL, crosswalk_sql)


def resolved_opt_outs(crosswalk_sql: str = BUILD_CROSSWALK_SQL) -> str:
    return _resolved(CLEAN_OPT_OUTS_SQL, crosswalk_sql)


RESOLVE_IDENTIFIERS_SQL = f"""
SELECT 'patients' AS feed, ipp, patient_id, is_deprecated, delivery_id FROM ({resolved_patients()})
UNION ALL
SELECT 'addresses', ipp, patient_id, is_deprecated, delivery_id FROM ({resolved_addresses()})
UNION ALL
SELECT 'opt_outs', ipp, patient_id, is_deprecated, delivery_id FROM ({resolved_opt_outs()})
"""


def ranked_patients(crosswalk_sql: str = BUILD_CROSSWALK_SQL) -> str:
    return f"""
SELECT *, row_number() OVER (
  PARTITION BY patient_id
  ORDER BY CASE WHEN is_deprecated IS NULL THEN 0 WHEN NOT is_deprecated THEN 1 ELSE 2 END,
           coalesce(date_fin_validite, '9999-12-31') DESC,
           ipp ASC NULLS LAST, nom_naissance ASC NULLS LAST,
           array_to_string(prenoms, ',') ASC NULLS LAST, date_naissance ASC NULLS LAST,
           sexe ASC NULLS LAST, date_deces ASC NULLS LAST) AS rn
FROM ({resolved_patients(crosswalk_sql)})
"""


def survivors(crosswalk_sql: str = BUILD_CROSSWALK_SQL) -> str:
    return f"""
SELECT patient_id, nom_naissance,
       CASE WHEN prenoms IS NULL OR len(prenoms) = 0 THEN ['UNKNOWN'] ELSE prenoms END
         AS prenoms,
       date_naissance, sexe, date_deces
FROM ({ranked_patients(crosswalk_sql)})
WHERE rn = 1 AND nom_naissance IS NOT NULL
"""


SELECT_SURVIVORS_SQL = survivors()


def address_rollup(crosswalk_sql: str = BUILD_CROSSWALK_SQL) -> str:
    return f"""
SELECT patient_id,
       list({{'line': line, 'postalCode': postalCode, 'city': city, 'country': country,
              'use': "use"}}
            ORDER BY rnk, line NULLS FIRST, postalCode NULLS FIRST, city NULLS FIRST,
                     country NULLS FIRST, "use" NULLS FIRST) AS address
FROM (
  SELECT patient_id, line, postalCode, city, country, "use", min(rnk) AS rnk
  FROM (
    SELECT patient_id,
           CASE WHEN type_adresse = 'actuelle' THEN 1
                WHEN type_adresse = 'domicile' THEN 2 ELSE 3 END AS rnk,
           {collapsed_upper('ligne_adresse')} AS line,
           code_postal AS postalCode, ville AS city, pays AS country,
           CASE WHEN type_adresse = 'ancienne' THEN 'old' ELSE 'home' END AS "use"
    FROM ({resolved_addresses(crosswalk_sql)}))
  GROUP BY ALL)
GROUP BY patient_id
"""


ROLL_UP_ADDRESSES_SQL = address_rollup()


def opt_out_rollup(crosswalk_sql: str = BUILD_CROSSWALK_SQL) -> str:
    return f"""
SELECT patient_id, bool_or(coalesce(opposition = 'O', false)) AS hasOpposition
FROM ({resolved_opt_outs(crosswalk_sql)})
GROUP BY patient_id
"""


ROLL_UP_OPT_OUTS_SQL = opt_out_rollup()


def consolidated(crosswalk_sql: str = BUILD_CROSSWALK_SQL) -> str:
    return f"""
SELECT s.patient_id, s.nom_naissance, s.prenoms, s.date_naissance, s.sexe, s.date_deces,
       a.address, coalesce(o.hasOpposition, false) AS hasOpposition,
       s.date_deces IS NULL AS active
FROM ({survivors(crosswalk_sql)}) s
LEFT JOIN ({address_rollup(crosswalk_sql)}) a ON s.patient_id = a.patient_id
LEFT JOIN ({opt_out_rollup(crosswalk_sql)}) o ON s.patient_id = o.patient_id
"""


CONSOLIDATE_PATIENTS_SQL = consolidated()

_DIV = '<div xmlns="http://www.w3.org/1999/xhtml">Patient details</div>'


def document_json(line_as_array: bool = False) -> str:
    """SQL expression: the Patient document of a consolidated row, nulls dropped."""
    line = "CASE WHEN a.line IS NOT NULL THEN [a.line] END" if line_as_array else "a.line"
    return f"""json_merge_patch('{{}}', to_json({{
  'resourceType': 'Patient',
  'id': CAST(patient_id AS VARCHAR),
  'text': {{'status': 'generated', 'div': '{_DIV}'}},
  'identifier': [json_merge_patch('{{}}', to_json({{'use': 'usual',
      'system': 'http://fhir.healthdata.fr/sid/ipp', 'value': CAST(patient_id AS VARCHAR)}}))],
  'active': active,
  'name': [json_merge_patch('{{}}', to_json({{'use': 'official', 'family': nom_naissance,
      'given': prenoms}}))],
  'gender': CASE WHEN sexe = 'H' THEN 'male' WHEN sexe = 'F' THEN 'female' ELSE 'unknown' END,
  'birthDate': date_naissance,
  'deceasedDateTime': date_deces,
  'address': list_transform(address, lambda a: json_merge_patch('{{}}', to_json({{
      'line': {line}, 'postalCode': a.postalCode, 'city': a.city, 'country': a.country,
      'use': a."use"}}))),
  'extension': CASE WHEN hasOpposition THEN [{{'url':
      'http://fhir.healthdata.fr/StructureDefinition/opposition', 'valueBoolean': true}}] END
}}))"""


EXPORT_FHIR_PATIENTS_SQL = (
    f"SELECT CAST({document_json()} AS VARCHAR) AS json FROM ({CONSOLIDATE_PATIENTS_SQL})"
)
EXPORT_FHIR_PATIENTS_STRICT_SQL = (
    f"SELECT CAST({document_json(True)} AS VARCHAR) AS json FROM ({CONSOLIDATE_PATIENTS_SQL})"
)



def _is_blank(x: str) -> str:
    return f"regexp_full_match({x}, '[ \\t\\r\\n]*')"


def _faults() -> str:
    """SQL: faulty elements of a consolidated row, ascending."""
    tests = {f: f"len(list_filter(address, lambda a: {_is_blank('a.' + f)})) > 0" for f in ("city", "country", "line", "postalCode")}
    tests["family"] = _is_blank("nom_naissance")
    tests["given"] = f"len(list_filter(prenoms, lambda x: {_is_blank('x')})) > 0"
    tests["id"] = "patient_id IS NULL"
    each = ", ".join(f"CASE WHEN {tests[name]} THEN '{name}' END" for name in sorted(tests))
    return f"list_filter([{each}], lambda x: x IS NOT NULL)"


PUBLISH_VALID_DOCUMENTS_SQL = f"""
SELECT patient_id, CAST({document_json(True)} AS VARCHAR) AS json, {_faults()} AS errors
FROM ({CONSOLIDATE_PATIENTS_SQL})
"""

"""Reference SQL (DuckDB dialect) for the reports in :mod:`medrecon.plans.reports`.

Each constant states over the raw tables (registered as views under their own names) what
the report returns; the tests compare both.  Approximate, scored and raw-file reports have
no constant here: their tests use tolerances, brute force or round trips instead.
"""

from __future__ import annotations

from medrecon.plans.core_sql import (
    BUILD_CROSSWALK_SQL,
    CLEAN_ADDRESSES_SQL,
    CLEAN_OPT_OUTS_SQL,
    CLEAN_PATIENTS_SQL,
    CLEAN_REGISTRY_SQL,
    CONSOLIDATE_PATIENTS_SQL,
    _NAMES,
    _resolved,
    collapsed_upper,
    consolidated,
    document_json,
    ident,
    iso_date,
    opt_out_code,
    ranked_patients,
    resolved_addresses,
    resolved_opt_outs,
    resolved_patients,
    sex_code,
    status_code,
)

_BLANK = r"^[ \t\n\x0B\f\r]*$"

RAW_COLUMNS = {
    "patient_feed": [
        "ipp", "nom_naissance", "nom_usuel", "prenoms", "date_naissance", "sexe",
        "date_deces", "date_fin_validite", "_c8",
    ],
    "address_feed": [
        "ipp", "ligne_adresse", "code_postal", "ville", "pays", "type_adresse",
        "date_debut", "date_fin",
    ],
    "ipp_registry": ["ipp", "statut", "ipp_principal", "date_modification"],
    "optout_feed": ["ipp", "opposition", "date_recueil"],
}

# Raw column -> SQL expression of its cleaned value (None: dropped by cleaning).
_CLEANED = {
    "ipp": ident("ipp"),
    "ipp_principal": ident("ipp_principal"),
    "nom_naissance": collapsed_upper("nom_naissance"),
    "nom_usuel": collapsed_upper("nom_usuel"),
    "ville": collapsed_upper("ville"),
    "pays": "upper(trim(pays, ' '))",
    "prenoms": _NAMES,
    "sexe": sex_code("sexe"),
    "statut": status_code("statut"),
    "opposition": opt_out_code("opposition"),
    "ligne_adresse": "ligne_adresse",
    "code_postal": "code_postal",
    "type_adresse": "type_adresse",
    "_c8": None,
}
for _c in ("date_naissance", "date_deces", "date_fin_validite", "date_debut", "date_fin",
           "date_modification", "date_recueil"):
    _CLEANED[_c] = iso_date(_c)

CHECKED = {
    "patient_feed": ["ipp", "sexe", "date_naissance", "date_deces", "date_fin_validite"],
    "address_feed": ["ipp", "date_debut", "date_fin"],
    "ipp_registry": ["ipp", "ipp_principal", "statut", "date_modification"],
    "optout_feed": ["ipp", "opposition", "date_recueil"],
}
_DATE_COLS = {c for c in _CLEANED if c.startswith("date_")}
_CODE_COLS = {"sexe", "statut", "opposition"}


def _unreadable(c: str) -> str:
    return f"({c} IS NOT NULL AND ({_CLEANED[c]}) IS NULL)"


_DOCS = f"(SELECT patient_id FROM ({CONSOLIDATE_PATIENTS_SQL}) WHERE patient_id IS NOT NULL)"

IDENTIFIER_LOOKUP_SQL = f"""
WITH ids AS (
  SELECT DISTINCT ipp FROM (
    SELECT ipp FROM ({CLEAN_PATIENTS_SQL}) UNION ALL SELECT ipp FROM ({CLEAN_ADDRESSES_SQL})
    UNION ALL SELECT ipp FROM ({CLEAN_OPT_OUTS_SQL}) UNION ALL SELECT ipp FROM ({CLEAN_REGISTRY_SQL})
    UNION ALL SELECT ipp_principal FROM ({CLEAN_REGISTRY_SQL}))
  WHERE ipp IS NOT NULL),
res AS (
  SELECT DISTINCT i.ipp, coalesce(w.patient_id, i.ipp) AS patient_id
  FROM ids i LEFT JOIN ({BUILD_CROSSWALK_SQL}) w ON i.ipp = w.source_ipp)
SELECT r.ipp, r.patient_id, d.patient_id IS NOT NULL AS has_document
FROM res r LEFT JOIN {_DOCS} d ON r.patient_id = d.patient_id
"""

_LINKS = f"""(
  SELECT DISTINCT patient_id, ipp FROM (
    SELECT patient_id, ipp FROM ({resolved_patients()})
    UNION ALL SELECT patient_id, ipp FROM ({resolved_addresses()})
    UNION ALL SELECT patient_id, ipp FROM ({resolved_opt_outs()})
    UNION ALL SELECT patient_id, source_ipp FROM ({BUILD_CROSSWALK_SQL}))
  WHERE patient_id IS NOT NULL AND ipp IS NOT NULL)"""

IDENTITY_GROUPS_SQL = f"""
WITH docs AS {_DOCS},
g AS (SELECT patient_id, list(ipp ORDER BY ipp) AS source_ids FROM {_LINKS}
      WHERE patient_id IN (SELECT patient_id FROM docs) GROUP BY patient_id)
SELECT d.patient_id, coalesce(g.source_ids, []::BIGINT[]) AS source_ids,
       CAST(len(coalesce(g.source_ids, []::BIGINT[])) AS INTEGER) AS id_count
FROM docs d LEFT JOIN g ON d.patient_id = g.patient_id
"""

RESEARCH_EXCLUSION_IDS_SQL = f"""
SELECT l.ipp, l.patient_id FROM {_LINKS} l
WHERE l.patient_id IN (SELECT patient_id FROM ({CONSOLIDATE_PATIENTS_SQL})
                       WHERE hasOpposition AND patient_id IS NOT NULL)
"""

DROPPED_PERSONS_SQL = f"""
WITH kept AS (SELECT patient_id FROM ({ranked_patients()}) WHERE rn = 1 AND nom_naissance IS NULL),
st AS (SELECT patient_id, count(*) AS records, count(nom_naissance) AS named
       FROM ({resolved_patients()}) GROUP BY patient_id)
SELECT k.patient_id, st.named > 0 AS named_elsewhere, st.records
FROM kept k JOIN st ON k.patient_id IS NOT DISTINCT FROM st.patient_id
"""

CANDIDATE_DUPLICATE_PERSONS_SQL = f"""
WITH p AS (SELECT patient_id, nom_naissance, prenoms[1] AS g, date_naissance
           FROM ({CONSOLIDATE_PATIENTS_SQL})
           WHERE patient_id IS NOT NULL AND date_naissance IS NOT NULL)
SELECT a.patient_id AS patient_id_a, b.patient_id AS patient_id_b
FROM p a JOIN p b ON a.nom_naissance = b.nom_naissance AND a.g = b.g
  AND a.date_naissance = b.date_naissance AND a.patient_id < b.patient_id
"""

UNREGISTERED_IDENTIFIERS_SQL = f"""
WITH used AS (
  SELECT ipp, 1 AS p, 0 AS a, 0 AS o FROM ({CLEAN_PATIENTS_SQL})
  UNION ALL SELECT ipp, 0, 1, 0 FROM ({CLEAN_ADDRESSES_SQL})
  UNION ALL SELECT ipp, 0, 0, 1 FROM ({CLEAN_OPT_OUTS_SQL}))
SELECT ipp, CAST(sum(p) AS BIGINT) AS patient_rows, CAST(sum(a) AS BIGINT) AS address_rows,
       CAST(sum(o) AS BIGINT) AS optout_rows
FROM used
WHERE ipp IS NOT NULL
  AND ipp NOT IN (SELECT ipp FROM ({CLEAN_REGISTRY_SQL}) WHERE ipp IS NOT NULL)
GROUP BY ipp
"""

ORPHAN_CHILD_ROWS_SQL = f"""
WITH r AS (SELECT 'addresses' AS feed, patient_id FROM ({resolved_addresses()})
           UNION ALL SELECT 'opt_outs', patient_id FROM ({resolved_opt_outs()}))
SELECT feed, patient_id, count(*) AS rows FROM r
WHERE patient_id IS NULL OR patient_id NOT IN (SELECT patient_id FROM {_DOCS})
GROUP BY feed, patient_id
"""

RETIRED_ID_USAGE_SQL = f"""
WITH r AS (
  SELECT 'patients' AS feed, is_deprecated, delivery_id FROM ({resolved_patients()})
  UNION ALL SELECT 'addresses', is_deprecated, delivery_id FROM ({resolved_addresses()})
  UNION ALL SELECT 'opt_outs', is_deprecated, delivery_id FROM ({resolved_opt_outs()}))
SELECT d.site, r.feed, count(*) AS rows
FROM r LEFT JOIN deliveries d ON r.delivery_id = d.delivery_id
WHERE r.is_deprecated
GROUP BY d.site, r.feed
"""

_FIELDS = ("nom_naissance", "date_naissance", "sexe", "date_deces")
SURVIVOR_CONFLICTS_SQL = "WITH k AS (SELECT * FROM ({rp}) rp WHERE EXISTS (SELECT 1 FROM ({cons}) c WHERE c.patient_id IS NOT DISTINCT FROM rp.patient_id))\n".format(
    rp=resolved_patients(), cons=CONSOLIDATE_PATIENTS_SQL
) + "\nUNION ALL\n".join(
    f"SELECT patient_id, '{f}' AS field, count(DISTINCT {f}) AS distinct_values FROM k "
    f"GROUP BY patient_id HAVING count(DISTINCT {f}) >= 2"
    for f in _FIELDS
)

OPT_OUT_CONFLICTS_SQL = f"""
SELECT patient_id, count(*) FILTER (WHERE opposition = 'O') AS yes_rows,
       count(*) FILTER (WHERE opposition = 'N') AS no_rows
FROM ({resolved_opt_outs()})
WHERE patient_id IS NOT NULL
GROUP BY patient_id
HAVING count(*) FILTER (WHERE opposition = 'O') > 0 AND count(*) FILTER (WHERE opposition = 'N') > 0
"""

ACTIVITY_AFTER_DEATH_SQL = f"""
WITH deaths AS (SELECT patient_id, date_deces FROM ({CONSOLIDATE_PATIENTS_SQL})
                WHERE date_deces IS NOT NULL AND patient_id IS NOT NULL),
ev AS (SELECT patient_id, date_recueil AS d, 'opt_outs' AS feed FROM ({resolved_opt_outs()})
       UNION ALL SELECT patient_id, date_debut, 'addresses' FROM ({resolved_addresses()}))
SELECT ev.patient_id, ev.feed, count(*) AS rows
FROM ev JOIN deaths ON ev.patient_id = deaths.patient_id
WHERE ev.d > deaths.date_deces
GROUP BY ev.patient_id, ev.feed
"""

_EDGES = f"""(SELECT ipp, min(ipp_principal) AS nxt FROM ({CLEAN_REGISTRY_SQL})
  WHERE ipp IS NOT NULL AND ipp_principal IS NOT NULL AND ipp_principal <> ipp GROUP BY ipp)"""

RESOLVE_IDENTIFIER_CHAINS_SQL = f"""
WITH RECURSIVE e AS {_EDGES},
walk(start, cur, hops, path) AS (
  SELECT DISTINCT ipp, ipp, 0, [ipp] FROM ({CLEAN_REGISTRY_SQL}) WHERE ipp IS NOT NULL
  UNION ALL
  SELECT w.start, e.nxt, w.hops + 1, list_append(w.path, e.nxt)
  FROM walk w JOIN e ON w.cur = e.ipp
  WHERE NOT list_contains(w.path, e.nxt)),
last AS (SELECT start, arg_max(cur, hops) AS cur, max(hops) AS hops FROM walk GROUP BY start)
SELECT l.start AS ipp, CASE WHEN e.ipp IS NULL THEN l.cur END AS final_id,
       CAST(CASE WHEN e.ipp IS NULL THEN l.hops END AS INTEGER) AS hops
FROM last l LEFT JOIN e ON l.cur = e.ipp
"""

IDENTITY_COMPONENTS_SQL = f"""
WITH RECURSIVE r AS ({CLEAN_REGISTRY_SQL}),
edges AS (SELECT ipp AS a, ipp_principal AS b FROM r WHERE ipp IS NOT NULL AND ipp_principal IS NOT NULL
          UNION SELECT ipp_principal, ipp FROM r WHERE ipp IS NOT NULL AND ipp_principal IS NOT NULL),
nodes AS (SELECT DISTINCT x AS node FROM (SELECT ipp AS x FROM r UNION ALL SELECT ipp_principal FROM r)
          WHERE x IS NOT NULL),
reach(node, other) AS (
  SELECT node, node FROM nodes
  UNION SELECT reach.node, edges.b FROM reach JOIN edges ON reach.other = edges.a)
SELECT node AS ipp, min(other) AS component_id, count(DISTINCT other) AS component_size
FROM reach GROUP BY node
"""

_TRANSITIVE_CROSSWALK = f"""
SELECT w.source_ipp, coalesce(c.final_id, w.patient_id) AS patient_id, w.is_deprecated
FROM ({BUILD_CROSSWALK_SQL}) w LEFT JOIN ({RESOLVE_IDENTIFIER_CHAINS_SQL}) c ON w.source_ipp = c.ipp
"""

CONSOLIDATE_TRANSITIVE_SQL = consolidated(_TRANSITIVE_CROSSWALK)

LAYER_ROW_COUNTS_SQL = f"""
SELECT feed, raw_rows, cleaned_rows, raw_rows = cleaned_rows AS equal FROM (
  SELECT 'patients' AS feed, (SELECT count(*) FROM patient_feed) AS raw_rows,
         (SELECT count(*) FROM ({CLEAN_PATIENTS_SQL})) AS cleaned_rows
  UNION ALL SELECT 'addresses', (SELECT count(*) FROM address_feed),
         (SELECT count(*) FROM ({CLEAN_ADDRESSES_SQL}))
  UNION ALL SELECT 'registry', (SELECT count(*) FROM ipp_registry),
         (SELECT count(*) FROM ({CLEAN_REGISTRY_SQL}))
  UNION ALL SELECT 'opt_outs', (SELECT count(*) FROM optout_feed),
         (SELECT count(*) FROM ({CLEAN_OPT_OUTS_SQL})))
"""


def _null_profile_rows() -> str:
    parts = []
    for table, cols in RAW_COLUMNS.items():
        for c in cols:
            cleaned = _CLEANED[c]
            nc = (
                "CAST(NULL AS BIGINT)"
                if cleaned is None
                else f"count(*) FILTER (WHERE ({cleaned}) IS NULL)"
            )
            parts.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
                f"count(*) - count({c}) AS null_raw, "
                f"count(*) FILTER (WHERE {c} IS NOT NULL AND regexp_matches({c}, '{_BLANK}')) AS blank_raw, "
                f"{nc} AS null_cleaned FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


NULL_PROFILE_SQL = _null_profile_rows()

UNPARSED_VALUES_REPORT_SQL = (
    "SELECT table_name, column_name, raw_value, count(*) AS rows FROM (\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS raw_value FROM {t} "
        f"WHERE {_unreadable(c)}"
        for t, cols in CHECKED.items()
        for c in cols
    )
    + "\n) GROUP BY table_name, column_name, raw_value"
)

QUARANTINE_BAD_IDS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, ipp AS raw_ipp, "
    f"CASE WHEN ipp IS NULL OR regexp_matches(ipp, '{_BLANK}') THEN 'missing' ELSE 'malformed' END AS reason, "
    f"delivery_id FROM {t} WHERE ({ident('ipp')}) IS NULL"
    for t in RAW_COLUMNS
)

DATE_COHERENCE_ANOMALIES_SQL = f"""
WITH p AS ({CLEAN_PATIENTS_SQL}), a AS ({CLEAN_ADDRESSES_SQL})
SELECT 'patient_feed' AS table_name, ipp, delivery_id, 'death_before_birth' AS anomaly
  FROM p WHERE date_deces < date_naissance
UNION ALL SELECT 'patient_feed', ipp, delivery_id, 'birth_after_receipt'
  FROM p WHERE date_naissance > strftime(received_at, '%Y-%m-%d')
UNION ALL SELECT 'patient_feed', ipp, delivery_id, 'death_after_receipt'
  FROM p WHERE date_deces > strftime(received_at, '%Y-%m-%d')
UNION ALL SELECT 'address_feed', ipp, delivery_id, 'end_before_start'
  FROM a WHERE date_fin < date_debut
"""

EXACT_DUPLICATE_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) FILTER (WHERE n > 1) AS groups, "
    f"CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS surplus_rows FROM ("
    f"SELECT count(*) AS n FROM {t} GROUP BY {', '.join(cols + ['delivery_id', 'received_at'])})"
    for t, cols in RAW_COLUMNS.items()
)

REGISTRY_ANOMALIES_SQL = f"""
WITH r AS (SELECT {ident('ipp')} AS ipp, {status_code('statut')} AS statut, statut AS raw_statut,
                  {ident('ipp_principal')} AS ipp_principal FROM ipp_registry),
r2 AS (SELECT *, coalesce(statut = 'DEPRECIE', false) AS dep FROM r WHERE ipp IS NOT NULL),
mv AS (SELECT ipp, bool_or(dep OR coalesce(ipp_principal <> ipp, false)) AS moves_on
       FROM r2 GROUP BY ipp),
ver AS (SELECT ipp, count(*) AS versions FROM (SELECT DISTINCT ipp, statut, ipp_principal FROM r2)
        GROUP BY ipp)
SELECT DISTINCT ipp, anomaly FROM (
  SELECT ipp, 'retired_without_target' AS anomaly FROM r2 WHERE dep AND ipp_principal IS NULL
  UNION ALL SELECT ipp, 'target_unregistered' FROM r2
    WHERE ipp_principal IS NOT NULL AND ipp_principal NOT IN (SELECT ipp FROM r2)
  UNION ALL SELECT ipp, 'chained_target' FROM r2
    WHERE ipp_principal <> ipp
      AND EXISTS (SELECT 1 FROM mv WHERE mv.ipp = r2.ipp_principal AND mv.moves_on)
  UNION ALL SELECT ipp, 'self_target' FROM r2 WHERE ipp_principal = ipp
  UNION ALL SELECT ipp, 'active_with_target' FROM r2
    WHERE NOT dep AND ipp_principal IS NOT NULL AND ipp_principal <> ipp
  UNION ALL SELECT ipp, 'conflicting_rows' FROM ver WHERE versions > 1
  UNION ALL SELECT ipp, 'unreadable_status' FROM r2 WHERE statut IS NULL AND raw_statut IS NOT NULL)
"""

FHIR_DOCUMENT_CHECKS_SQL = f"""
WITH c AS ({CONSOLIDATE_PATIENTS_SQL})
SELECT 'missing_id' AS rule, count(*) FILTER (WHERE patient_id IS NULL) AS documents FROM c
UNION ALL SELECT 'empty_family', count(*) FILTER (WHERE nom_naissance = '') FROM c
UNION ALL SELECT 'unknown_gender', count(*) FILTER (WHERE sexe IS NULL OR sexe NOT IN ('H', 'F')) FROM c
UNION ALL SELECT 'deceased_but_active', count(*) FILTER (WHERE date_deces IS NOT NULL AND active) FROM c
UNION ALL SELECT 'address_line_not_array',
  count(*) FILTER (WHERE len(list_filter(address, lambda a: a.line IS NOT NULL)) > 0) FROM c
UNION ALL SELECT 'given_placeholder', count(*) FILTER (WHERE prenoms = ['UNKNOWN']) FROM c
"""

HEAVY_IDENTIFIERS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, ipp AS raw_ipp, count(*) AS rows, "
    f"count(*) / (SELECT count(*) FROM {t}) AS share FROM {t} WHERE ipp IS NOT NULL "
    f"GROUP BY ipp HAVING count(*) >= 0.005 * (SELECT count(*) FROM {t})"
    for t in RAW_COLUMNS
)

CODE_VOCABULARY_REPORT_SQL = """
WITH toks AS (
  SELECT 'sexe' AS vocabulary, sexe AS raw_value, lower(trim(sexe, ' ')) AS k
    FROM patient_feed WHERE sexe IS NOT NULL
  UNION ALL SELECT 'statut', statut, lower(trim(statut, ' ')) FROM ipp_registry WHERE statut IS NOT NULL
  UNION ALL SELECT 'opposition', opposition, lower(trim(opposition, ' '))
    FROM optout_feed WHERE opposition IS NOT NULL
  UNION ALL SELECT 'type_adresse', type_adresse, type_adresse
    FROM address_feed WHERE type_adresse IS NOT NULL),
cm AS (SELECT DISTINCT vocabulary, raw_value, code FROM code_map)
SELECT t.vocabulary, t.raw_value,
       CASE WHEN any_value(cm.code) IS NOT NULL THEN any_value(cm.code)
            WHEN t.vocabulary = 'statut' AND contains(lower(t.raw_value), 'actif') THEN 'ACTIF' END
         AS code,
       count(*) AS rows
FROM toks t LEFT JOIN cm ON cm.vocabulary = t.vocabulary AND cm.raw_value = t.k
GROUP BY t.vocabulary, t.raw_value
"""


def _scorecard() -> str:
    per_row, surplus = [], []
    for t, cols in RAW_COLUMNS.items():
        dates = [c for c in CHECKED[t] if c in _DATE_COLS]
        codes = [c for c in CHECKED[t] if c in _CODE_COLS]
        bad_dates = " + ".join(f"CAST({_unreadable(c)} AS BIGINT)" for c in dates) or "0"
        bad_codes = " + ".join(f"CAST({_unreadable(c)} AS BIGINT)" for c in codes) or "0"
        per_row.append(
            f"SELECT d.site, CAST(({ident('f.ipp')}) IS NULL AS BIGINT) AS bad_id, "
            f"{bad_dates} AS bad_dates, "
            f"{bad_codes} AS bad_codes FROM {t} f LEFT JOIN deliveries d ON f.delivery_id = d.delivery_id"
        )
        group_cols = ", ".join(f"f.{c}" for c in cols + ["delivery_id", "received_at"])
        surplus.append(
            f"SELECT site, sum(n - 1) AS s FROM (SELECT d.site, count(*) AS n FROM {t} f "
            f"LEFT JOIN deliveries d ON f.delivery_id = d.delivery_id GROUP BY d.site, {group_cols}) "
            f"GROUP BY site"
        )
    return f"""
WITH rows AS ({' UNION ALL '.join(per_row)}),
sur AS (SELECT site, CAST(sum(s) AS BIGINT) AS surplus_rows FROM ({' UNION ALL '.join(surplus)}) GROUP BY site),
tot AS (SELECT site, count(*) AS rows, CAST(sum(bad_id) AS BIGINT) AS bad_id_rows,
               CAST(sum(bad_dates) AS BIGINT) AS bad_date_values,
               CAST(sum(bad_codes) AS BIGINT) AS unknown_code_values FROM rows GROUP BY site)
SELECT tot.site, rows, bad_id_rows, bad_date_values, unknown_code_values,
       coalesce(sur.surplus_rows, 0) AS surplus_rows
FROM tot LEFT JOIN sur ON tot.site IS NOT DISTINCT FROM sur.site
"""


SITE_QUALITY_SCORECARD_SQL = _scorecard()

LATE_DELIVERIES_SQL = """
SELECT a.delivery_id, a.feed,
       CAST(floor(epoch(a.received_at - min(b.received_at))) AS BIGINT) AS late_by_seconds
FROM deliveries a JOIN deliveries b
  ON a.feed = b.feed AND a.stored_as = b.stored_as AND b.delivery_id > a.delivery_id
GROUP BY a.delivery_id, a.feed, a.received_at
HAVING min(b.received_at) < a.received_at
"""

_CONS = f"({CONSOLIDATE_PATIENTS_SQL})"

PATIENT_SUMMARY_COUNTS_SQL = f"""
SELECT count(*) AS documents,
       count(*) FILTER (WHERE sexe = 'H') AS male,
       count(*) FILTER (WHERE sexe = 'F') AS female,
       count(*) FILTER (WHERE sexe IS NULL OR sexe NOT IN ('H', 'F')) AS unknown,
       count(*) FILTER (WHERE NOT active) AS inactive,
       count(*) FILTER (WHERE hasOpposition) AS opted_out,
       CAST(coalesce(sum(len(address)), 0) AS BIGINT) AS addresses,
       CAST(coalesce(sum(len(list_filter(address, lambda a: a."use" = 'home'))), 0) AS BIGINT)
         AS home_addresses,
       CAST(coalesce(sum(len(list_filter(address, lambda a: a."use" = 'old'))), 0) AS BIGINT)
         AS old_addresses
FROM {_CONS}
"""

RESEARCH_COHORT_SQL = (
    f"SELECT patient_id, CAST({document_json()} AS VARCHAR) AS json FROM {_CONS} "
    "WHERE NOT hasOpposition"
)

CURRENT_ADDRESS_SQL = f"""
SELECT patient_id, address[1].line AS line, address[1].postalCode AS postalCode,
       address[1].city AS city, address[1].country AS country, address[1]."use" AS "use"
FROM {_CONS} WHERE address IS NOT NULL
"""

PATIENTS_PER_CITY_SQL = f"SELECT city, count(*) AS persons FROM ({CURRENT_ADDRESS_SQL}) GROUP BY city"

AGE_BAND_COUNTS_SQL = f"""
WITH b AS (SELECT CAST(date_naissance AS DATE) AS b FROM {_CONS} WHERE active),
a AS (SELECT b, 2026 - year(b) - CASE WHEN month(b) > 1 OR day(b) > 1 THEN 1 ELSE 0 END AS age FROM b)
SELECT CASE WHEN b IS NULL THEN 'unknown' WHEN b > DATE '2026-01-01' THEN 'future'
            WHEN age >= 100 THEN '100+'
            ELSE CAST(age // 10 * 10 AS VARCHAR) || '-' || CAST(age // 10 * 10 + 9 AS VARCHAR) END
         AS band,
       count(*) AS persons
FROM a GROUP BY 1
"""

DEATHS_BY_YEAR_SQL = f"""
SELECT CAST(year(CAST(date_deces AS DATE)) AS INTEGER) AS death_year, count(*) AS persons
FROM {_CONS} WHERE date_deces IS NOT NULL GROUP BY 1
"""

SITE_CONTRIBUTION_SQL = f"""
WITH r AS (
  SELECT delivery_id, patient_id FROM ({resolved_patients()})
  UNION ALL SELECT delivery_id, patient_id FROM ({resolved_addresses()})
  UNION ALL SELECT delivery_id, patient_id FROM ({resolved_opt_outs()})
  UNION ALL SELECT delivery_id, patient_id FROM ({_resolved(CLEAN_REGISTRY_SQL)}))
SELECT d.site, d.feed, sum(n)::BIGINT AS rows, count(DISTINCT r.patient_id) AS persons
FROM (SELECT delivery_id, patient_id, 0 AS n FROM r
  UNION ALL SELECT delivery_id, NULL, 1 FROM patient_feed
  UNION ALL SELECT delivery_id, NULL, 1 FROM address_feed
  UNION ALL SELECT delivery_id, NULL, 1 FROM ipp_registry
  UNION ALL SELECT delivery_id, NULL, 1 FROM optout_feed) r
LEFT JOIN deliveries d ON r.delivery_id = d.delivery_id
GROUP BY d.site, d.feed
"""

SHARED_ADDRESSES_SQL = f"""
SELECT a.line AS line, a.postalCode AS postalCode, a.city AS city,
       count(DISTINCT patient_id) AS persons
FROM (SELECT patient_id, unnest(address) AS a FROM {_CONS} WHERE patient_id IS NOT NULL)
GROUP BY a.line, a.postalCode, a.city
HAVING count(DISTINCT patient_id) >= 2
"""

_FEED_IDS = " UNION ALL ".join(f"SELECT ipp FROM {t}" for t in RAW_COLUMNS)

# Every malformed value against every known identifier.
MALFORMED_ID_REPAIR_SQL = f"""
WITH ids AS ({_FEED_IDS}),
known AS (SELECT DISTINCT CAST({ident('ipp')} AS VARCHAR) AS k FROM ids WHERE {ident('ipp')} >= 0),
broken AS (
  SELECT ipp AS raw_ipp, count(*) AS rows, regexp_replace(regexp_replace(ipp, '\\.0$', ''), '[^0-9]', '', 'g') AS digits
  FROM ids WHERE ipp IS NOT NULL AND NOT regexp_matches(ipp, '{_BLANK}') AND {ident('ipp')} IS NULL GROUP BY ipp),
near AS (
  SELECT raw_ipp, max(k) FILTER (WHERE k = digits) AS same, min(k) AS any_one, count(*) AS n
  FROM broken JOIN known ON digits <> '' AND levenshtein(digits, k) <= 1 GROUP BY raw_ipp)
SELECT raw_ipp, CAST(coalesce(same, CASE WHEN n = 1 THEN any_one END) AS BIGINT) AS proposed_ipp, rows
FROM broken LEFT JOIN near USING (raw_ipp)
"""


def _drift(table: str, column: str) -> str:
    shape = f"regexp_replace({column}, '[0-9]', '9', 'g')" if column.startswith("date_") else f"lower(trim({column}, ' '))"
    return f"""
SELECT d.delivery_id, '{column}' AS column_name, d.n AS rows, sum(abs(
    coalesce(i.n, 0) / d.n - (v.n - coalesce(i.n, 0)) / nullif(t.n - d.n, 0))) / 2 AS distance
FROM (SELECT delivery_id, count(*) AS n FROM {table} GROUP BY 1) d
CROSS JOIN (SELECT count(*) AS n FROM {table}) t
CROSS JOIN (SELECT {shape} AS v, count(*) AS n FROM {table} GROUP BY 1) v
LEFT JOIN (SELECT delivery_id, {shape} AS v, count(*) AS n FROM {table} GROUP BY 1, 2) i
  ON i.delivery_id = d.delivery_id AND i.v IS NOT DISTINCT FROM v.v
GROUP BY d.delivery_id, d.n"""


DELIVERY_DRIFT_SQL = f"""
SELECT *, coalesce(distance > 0.1 + 2 / sqrt(rows), false) AS drifted
FROM ({' UNION ALL '.join(
    _drift(t, c) for t, columns in RAW_COLUMNS.items() for c in columns
    if c.startswith('date_') or c in ('sexe', 'statut', 'opposition', 'type_adresse')
)})
"""

# The address of every person on every day up to the day after their last change.
ADDRESS_TIMELINE_SQL = f"""
WITH held AS (
  SELECT DISTINCT patient_id, CAST(date_debut AS DATE) AS b, CAST(date_fin AS DATE) AS e,
         CASE type_adresse WHEN 'actuelle' THEN 1 WHEN 'domicile' THEN 2 ELSE 3 END AS rnk,
         {collapsed_upper('ligne_adresse')} AS line, code_postal, ville, pays
  FROM ({resolved_addresses()})
  WHERE date_debut <= coalesce(date_fin, date_debut)
    AND patient_id IN (SELECT patient_id FROM ({CONSOLIDATE_PATIENTS_SQL}))),
ends AS (SELECT patient_id, max(greatest(b, coalesce(e, b))) + 1 AS last FROM held GROUP BY patient_id),
days AS (
  SELECT patient_id, CAST(unnest(generate_series(b, least(coalesce(e, last), last), INTERVAL 1 DAY)) AS DATE) AS day,
         b, e IS NULL OR e > last AS open, rnk, line, code_postal, ville, pays, last
  FROM held JOIN ends USING (patient_id)),
best AS (
  SELECT * FROM days QUALIFY row_number() OVER (
    PARTITION BY patient_id, day ORDER BY b DESC, rnk, line NULLS FIRST, code_postal NULLS FIRST,
    ville NULLS FIRST, pays NULLS FIRST, open DESC) = 1),
runs AS (
  SELECT *, day - CAST(row_number() OVER (
    PARTITION BY patient_id, line, code_postal, ville, pays ORDER BY day) AS INTEGER) AS run FROM best)
SELECT patient_id, strftime(min(day), '%Y-%m-%d') AS valid_from,
       CASE WHEN max(day) < any_value(last) THEN strftime(max(day), '%Y-%m-%d') END AS valid_to,
       line, code_postal AS postalCode, ville AS city, pays AS country
FROM runs GROUP BY patient_id, line, code_postal, ville, pays, run
"""

# Everything that a research extract tells, without the pseudonyms.
RESEARCH_TRAITS_SQL = f"""
WITH people AS (
  SELECT CASE sexe WHEN 'H' THEN 'male' WHEN 'F' THEN 'female' ELSE 'unknown' END AS gender,
         CAST(left(date_naissance, 3) || '0' AS INTEGER) AS birth_decade, date_deces IS NOT NULL AS deceased,
         CASE WHEN regexp_full_match(trim(address[1].postalCode, ' '), '([0-9][0-9]|2A|2B)[0-9][0-9][0-9]')
              THEN left(trim(address[1].postalCode, ' '), 2) END AS department
  FROM ({CONSOLIDATE_PATIENTS_SQL}) WHERE patient_id IS NOT NULL AND NOT hasOpposition),
coarse AS (
  SELECT gender, birth_decade, deceased, CASE WHEN count(*) OVER (
    PARTITION BY gender, birth_decade, deceased, department) >= 5 THEN department END AS department
  FROM people)
SELECT * FROM coarse QUALIFY count(*) OVER (PARTITION BY gender, birth_decade, deceased, department) >= 5
"""

DOCUMENT_PROVENANCE_SQL = f"""
WITH ranked AS (
  SELECT *, rank() OVER (
    PARTITION BY patient_id
    ORDER BY CASE WHEN is_deprecated IS NULL THEN 0 WHEN NOT is_deprecated THEN 1 ELSE 2 END,
             coalesce(date_fin_validite, '9999-12-31') DESC, ipp NULLS LAST, nom_naissance NULLS LAST,
             array_to_string(prenoms, ',') NULLS LAST, date_naissance NULLS LAST, sexe NULLS LAST,
             date_deces NULLS LAST) AS place
  FROM ({_resolved(CLEAN_PATIENTS_SQL)})),
parts AS (
  SELECT patient_id, 'record' AS part, delivery_id FROM ranked WHERE place = 1
  UNION SELECT patient_id, 'address', delivery_id FROM ({_resolved(CLEAN_ADDRESSES_SQL)})
  UNION SELECT patient_id, 'opt_out', delivery_id FROM ({_resolved(CLEAN_OPT_OUTS_SQL)}) WHERE opposition = 'O'
  UNION SELECT ipp_principal, 'merge', delivery_id FROM ({CLEAN_REGISTRY_SQL}) WHERE ipp <> ipp_principal)
SELECT patient_id, part, delivery_id, site, file_name
FROM parts LEFT JOIN deliveries USING (delivery_id)
WHERE patient_id IN (SELECT patient_id FROM ({CONSOLIDATE_PATIENTS_SQL}))
"""

_DOCUMENTS = f"SELECT patient_id, CAST({document_json()} AS VARCHAR) AS json FROM ({CONSOLIDATE_PATIENTS_SQL})"


def _with_proposed_codes(sql: str) -> str:
    """The same query with the tokens of ``reports.PROPOSED_CODES`` in its lists."""
    for known, more in {
        "'male','1'": "'masculin'",
        "'female','2'": "'féminin'",
        "'deprecie','déprécié'": "'déprecié','deprecated'",
        "'true','1','opposé'": "'oppose','refus'",
    }.items():
        sql = sql.replace(known, f"{known},{more}")
    return sql.replace("type_adresse = 'ancienne'", "type_adresse IN ('ancienne', 'Ancienne')")


VOCABULARY_CHANGE_PREVIEW_SQL = f"""
WITH a AS ({_DOCUMENTS}), b AS ({_with_proposed_codes(_DOCUMENTS)})
SELECT coalesce(a.patient_id, b.patient_id) AS patient_id, a.json AS before, b.json AS after
FROM a FULL JOIN b ON a.patient_id IS NOT DISTINCT FROM b.patient_id
WHERE a.json IS DISTINCT FROM b.json
"""

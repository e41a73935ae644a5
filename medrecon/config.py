"""Vocabularies, formats and document constants shared by the cleaning and export steps.

The values below define what the hospital feeds mean; changing them changes results, so they
live in one place and are passed to the transforms as defaults.
"""

from __future__ import annotations

from dataclasses import dataclass

# Sex tokens, compared after trimming spaces and lower-casing, and the code they map to.
SEX_TOKENS: dict[str, tuple[str, ...]] = {
    "H": ("m", "h", "homme", "male", "1"),
    "F": ("f", "femme", "female", "2"),
}

# Research opt-out tokens, compared after trimming spaces and lower-casing.
OPT_OUT_TOKENS: dict[str, tuple[str, ...]] = {
    "O": ("o", "oui", "true", "1", "opposé"),
    "N": ("n", "non", "false", "0"),
}

# Registry status: these exact tokens mean retired; any other token containing the fragment
# means active ("inactif" therefore counts as active).
RETIRED_STATUS_TOKENS: tuple[str, ...] = ("deprecie", "déprécié")
ACTIVE_STATUS_FRAGMENT = "actif"
RETIRED = "DEPRECIE"
ACTIVE = "ACTIF"

# Accepted date layouts, tried in this order; each must match the whole untrimmed value.
DATE_FORMATS: tuple[str, ...] = ("yyyy-MM-dd", "dd/MM/yyyy", "dd-MM-yyyy", "yyyy/MM/dd")

# Address type (matched exactly, not cleaned) to preference rank; anything else ranks 3.
ADDRESS_TYPE_RANKS: dict[str, int] = {"actuelle": 1, "domicile": 2}
OTHER_ADDRESS_RANK = 3
# The one address type that exports as FHIR use "old"; everything else is "home".
OLD_ADDRESS_TYPE = "ancienne"

# Validity end assumed for records without one, so that open-ended records win.
OPEN_ENDED_VALIDITY = "9999-12-31"
# Given-name list used when a surviving record has none.
UNKNOWN_GIVEN_NAME = "UNKNOWN"

# FHIR document constants.
IDENTIFIER_SYSTEM = "http://fhir.healthdata.fr/sid/ipp"
OPT_OUT_EXTENSION_URL = "http://fhir.healthdata.fr/StructureDefinition/opposition"
NARRATIVE_DIV = '<div xmlns="http://www.w3.org/1999/xhtml">Patient details</div>'

# Expected CSV header of each delivered feed, keyed by the feed name used in deliveries.
FEED_COLUMNS: dict[str, tuple[str, ...]] = {
    "patients": (
        "ipp", "nom_naissance", "nom_usuel", "prenoms", "date_naissance", "sexe",
        "date_deces", "date_fin_validite",
    ),
    "adresses": (
        "ipp", "ligne_adresse", "code_postal", "ville", "pays", "type_adresse",
        "date_debut", "date_fin",
    ),
    "identifiants_ipp": ("ipp", "statut", "ipp_principal", "date_modification"),
    "opposition_recherche": ("ipp", "opposition", "date_recueil"),
}

# Optional extra columns some senders add to a feed; they are landed but not used downstream.
FEED_EXTRA_COLUMNS: dict[str, tuple[str, ...]] = {
    "opposition_recherche": ("_commentaire",),
}

# Feed name (as in deliveries) to the table holding its already-parsed rows.
FEED_TABLES: dict[str, str] = {
    "patients": "patient_feed",
    "adresses": "address_feed",
    "identifiants_ipp": "ipp_registry",
    "opposition_recherche": "optout_feed",
}

# Placeholder identifier used for unidentified admissions.
PLACEHOLDER_IPP = "999999999"
# Identifiers known to carry a large share of rows; identifier joins spread their rows.
HOT_IDS: tuple[int, ...] = (int(PLACEHOLDER_IPP),)


@dataclass(frozen=True)
class ExportOptions:
    """How patient documents are rendered.

    ``line_as_array`` writes each address line as a one-element JSON array, as FHIR R4 requires;
    the default keeps the plain string that downstream consumers of the original export expect.
    """

    line_as_array: bool = False
    identifier_system: str = IDENTIFIER_SYSTEM
    opt_out_extension_url: str = OPT_OUT_EXTENSION_URL
    narrative_div: str = NARRATIVE_DIV

"""Column expressions used by the cleaning and consolidation transforms.

Each function takes and returns a :class:`pyspark.sql.Column`, so it composes inside one
projection and stays inside whole-stage code generation.
"""

from medrecon.functions.codes import code_tokens, registry_status
from medrecon.functions.dates import normalize_date
from medrecon.functions.ids import parse_identifier
from medrecon.functions.names import default_given_names, parse_given_names
from medrecon.functions.text import collapse_whitespace, upper_collapsed, upper_trimmed

__all__ = [
    "code_tokens",
    "collapse_whitespace",
    "default_given_names",
    "normalize_date",
    "parse_given_names",
    "parse_identifier",
    "registry_status",
    "upper_collapsed",
    "upper_trimmed",
]

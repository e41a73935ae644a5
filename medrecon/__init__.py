"""medrecon: patient-identity consolidation on Spark.

Turns delivered patient, address, identifier-registry and research opt-out feeds into one
consolidated record and one FHIR R4 ``Patient`` document per person, and reports on the quality
of what the hospital sites send.  Every step is a DataFrame transform built from Spark's own
expressions, so Catalyst plans it and the work scales out with the cluster.

Layout:

- ``functions``: column expressions (identifiers, dates, text, coded values, given names).
- ``sources``: reading feed tables, parsing raw CSV lines, writing layers.
- ``operators``: table transforms (cleaning, identity resolution, roll-ups, FHIR documents,
  quality reports, graph walks over the identifier registry, record matching).
- ``plans``: jobs that read the feed tables from a folder and return a result DataFrame.
- ``streaming``: Structured Streaming versions of the cleaning, opt-out and document jobs.
"""

__version__ = "0.1.0"

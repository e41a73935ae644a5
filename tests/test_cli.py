"""The command line runs jobs and stages into the given folders."""

from __future__ import annotations

import os
import tempfile

from medrecon.__main__ import main


def test_job_and_stages(spark, sf0001):
    out = tempfile.mkdtemp(prefix="cli-")
    assert main(["job", "patient_summary_counts", "--input", sf0001, "--output", f"{out}/summary"]) == 0
    assert spark.read.parquet(f"{out}/summary").count() == 1
    assert main(["job", "export_fhir_patients", "--input", sf0001, "--output", f"{out}/docs"]) == 0
    assert spark.read.text(f"{out}/docs").count() > 0
    dest = f"{out}/layers"
    assert main(["stage", "landing", "--input", sf0001, "--dest", dest]) == 0
    assert main(["stage", "cleaning", "--dest", dest]) == 0
    assert main(["stage", "consolidation", "--dest", dest]) == 0
    assert os.path.exists(f"{dest}/documents/patients_fhir/_SUCCESS")

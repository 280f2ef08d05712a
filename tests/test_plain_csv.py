"""Raw CSV files without an arrival column: file name and position decide which row came first."""

from __future__ import annotations

import os

from cohortlens.plans import batch_jobs
from cohortlens.sources.csv import read_text_csv
from tests.rows import BASE

COLUMNS = [c for c in BASE if c not in ("short_description", "close_notes")]


def test_first_row_in_file_order_stays(spark, work_dir):
    landing, out = os.path.join(work_dir, "landing"), os.path.join(work_dir, "out")
    os.makedirs(landing)
    # made-up tickets; the second file repeats two of the first one's
    files = {"b.csv": [("INC1", "late"), ("INC3", "x\ny"), (" INC2 ", "late")], "a.csv": [("INC2", "first"), ("INC1", "first"), ("INC1", "second")]}
    for name, tickets in files.items():
        with open(os.path.join(landing, name), "w", encoding="utf-8") as file:
            file.write(",".join(COLUMNS) + "\n")
            for ticket, site in tickets:
                row = BASE | {"incident_id": ticket, "location": site}
                file.write(",".join(f'"{row[c]}"' for c in COLUMNS) + "\n")
    counts = batch_jobs.cohort_export_run(spark, read_text_csv(spark, landing, with_position=True), out)
    assert {r["dataset"]: r["row_count"] for r in counts.collect()}["cohort_clean"] == 3
    clean = batch_jobs.read_clean_export(spark, out)
    assert "ingest_seq" not in clean.columns
    assert {r["incident_id"]: r["location"] for r in clean.collect()} == {"INC1": "first", "INC2": "first", "INC3": "x\ny"}

"""The daily cleaning run: one store or one day at a time, from raw files to the published clean zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from cobbler.functions.paths import dwid_from_path, profile_from_path
from cobbler.operators.quality import enforce, gate
from cobbler.plans.cleaning import CLEANERS, clean_all
from cobbler.plans.quality_jobs import quality_report_for
from cobbler.sources.published_files import PublishedFiles
from cobbler.sources.raw_zone import raw_rows
from cobbler.workspace import checkpoint_root


def files_of(raw: DataFrame, store: str | None = None, day: dt.date | None = None) -> DataFrame:
    """Raw lines of the known stores' files, of one store or one day where these are given."""
    path = F.col("source_file")
    raw = raw.where(profile_from_path(path).isin(*([store] if store else CLEANERS)))
    return raw.where(dwid_from_path(path) == f"{day:%Y%m%d}") if day else raw


def clean_and_publish(raw: DataFrame, published: PublishedFiles, store: str | None = None, day: dt.date | None = None) -> DataFrame:
    """Clean and check the raw files of a store, a day or both, and bring the clean zone up to them.

    A file that passes replaces its published version; one that fails is withdrawn.  All
    others stay.  Ends in a `QualityGateError` that names every failing file and check,
    after everything else is published; else returns the verdicts.
    """
    checkpoint_root(raw.sparkSession)
    raw = files_of(raw, store, day)
    cleaned = clean_all(raw_rows(raw)).checkpoint()
    verdicts = gate(quality_report_for({s: cleaned.where(F.col("brand") == s) for s in CLEANERS}, raw)).checkpoint()
    published.publish(cleaned, verdicts)
    enforce(verdicts)
    return verdicts

"""cohortkit: research cohort extraction from hospital and ICU records on Spark.

The library reads seven clinical tables (patients, admissions, ICU stays,
diagnoses, the diagnosis dictionary, chart items and chart events) and builds
lazy DataFrames for demographics, diagnosis cohorts, vital signs, ventilation
episodes and ICU mortality, plus reports, data-quality checks, streaming
ingestion and writers.  See README.md.
"""

from cohortkit.session import get_session, work_dir
from cohortkit.sources.tables import ClinicalTables, SchemaMismatch

__all__ = ["ClinicalTables", "SchemaMismatch", "get_session", "work_dir"]

"""mergeline: consolidate messy, overlapping patient extracts into one trusted
FHIR R4 Patient document per person, as Spark DataFrame jobs.

Main entry points: :class:`Registry` (every stage of a run over four feeds),
:class:`RegistrySettings`, :func:`run_registry` (the CSV-driven job that
publishes NDJSON), :func:`read_feeds` (landed Parquet tables) and
:mod:`mergeline.plans.catalog` (named reports of ``(spark, base_dir)``).
"""

from mergeline.plans.registry import ExtractPaths, Registry, RegistrySettings, run_registry
from mergeline.sources.tables import Feeds, read_feeds

__version__ = "0.1.0"

__all__ = ["ExtractPaths", "Feeds", "Registry", "RegistrySettings", "read_feeds", "run_registry"]

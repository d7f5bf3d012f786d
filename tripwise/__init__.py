"""tripwise: a PySpark engine for taxi-trip extraction, cleaning, hexagon
enrichment and hotspot reporting.

Every operator is a plain ``DataFrame -> DataFrame`` function built from the
DataFrame API, so Catalyst plans, prunes and pushes filters down to the scan.
The only Python in the hot path is the vectorised (Arrow-batched) hexagon
indexer in :mod:`tripwise.functions.h3`.
"""

__version__ = "0.1.0"

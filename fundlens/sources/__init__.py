"""Readers, document selection and table sinks.

``tables``      landed tables read with their declared schemas
``documents``   current documents, JSON scans, seed and per-type lookups
``sinks``       overwrite / append / declared tables, versioned merge tables
"""

from fundlens.sources.tables import read_table
from fundlens.sources.documents import (
    current_documents,
    current_company_docs,
    current_person_docs,
    current_finorg_docs,
    scan_json_docs,
)
from fundlens.sources.sinks import write_table, append_rows, read_back

__all__ = [
    "read_table",
    "current_documents",
    "current_company_docs",
    "current_person_docs",
    "current_finorg_docs",
    "scan_json_docs",
    "write_table",
    "append_rows",
    "read_back",
]

"""Sources and sinks: landing export, schema store, path tables and layout."""

from strata.sources.lake import Lake
from strata.sources.landing import land_entity, land_tables, landing_summary
from strata.sources.schema_store import infer_and_store, schema_rows, stored_schema
from strata.sources.tables import create_table_like, create_typed_table, read_table, register

__all__ = [
    "Lake",
    "create_table_like",
    "create_typed_table",
    "infer_and_store",
    "land_entity",
    "land_tables",
    "landing_summary",
    "read_table",
    "register",
    "schema_rows",
    "stored_schema",
]

"""Readers and writers for the raw inputs and the derived tables."""

from flightops.sources.tables import (
    FILE_ORDER, FlightTables, import_tables, load_tables, read_table,
)

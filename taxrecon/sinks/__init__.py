"""Sinks: versioned, atomically replaced result tables and the report publisher."""

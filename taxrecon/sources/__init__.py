"""Sources: fixed-schema table readers, journal ingest, spreadsheet and return-document readers."""

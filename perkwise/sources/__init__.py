"""Data sources and sinks: schemas, warehouse tables, CSV exports and updatable tables."""

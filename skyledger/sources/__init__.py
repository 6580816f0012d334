"""Data sources and sinks: input tables, the layered store and the document archive."""

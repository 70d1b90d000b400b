"""Data sources and sinks: declared schemas, files, databases, result tables and the outbox."""

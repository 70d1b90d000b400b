"""Data ingestion: loading raw text exports, schema inference and database extracts."""

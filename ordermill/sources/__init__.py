"""Readers and writers: input tables, versioned tables, CSV, JSON, the catalog and JDBC."""

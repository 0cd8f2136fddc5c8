"""Readers and writers: input tables, typed CSV, versioned table stores, file layouts, JDBC helpers."""

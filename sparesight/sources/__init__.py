"""Scans of ERP tables, uploaded files, documents and JDBC sources."""

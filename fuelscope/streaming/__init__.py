"""Incremental and streaming maintenance of current tables and reports."""

"""Readers and writers for tables, CSV deliveries, logs, reports, policies and model packages."""

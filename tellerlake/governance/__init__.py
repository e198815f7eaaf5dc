"""Warehouse governance: source registration and PII erasure."""

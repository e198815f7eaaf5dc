"""Exact and approximate reports on accounts, customers and transaction volumes."""

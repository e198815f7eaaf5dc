"""Fraud and compliance checks beyond the high-value mart: temporal patterns, identity and network analysis."""

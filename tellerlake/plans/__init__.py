"""Batch jobs for change data capture, Bronze, Silver and Gold, run individually or end to end."""

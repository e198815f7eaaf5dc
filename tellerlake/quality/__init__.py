"""Data quality: declarative rules, profiling, integrity checks and reconciliations."""

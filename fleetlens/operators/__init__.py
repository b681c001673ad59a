"""Reusable DataFrame operators: single-pass period counts, latest-value state
tables, pair co-occurrence counts and connected components."""

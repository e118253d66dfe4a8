"""Readers for the stored tables and the raw transaction feeds."""

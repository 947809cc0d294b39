"""Readers for stored tables and raw payloads, the table store, and report writers."""

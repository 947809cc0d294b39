"""Structured Streaming loads that keep the stored tables current as payloads land."""

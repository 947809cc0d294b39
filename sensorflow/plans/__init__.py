"""End-to-end jobs: loads into the stored tables, scheduled refreshes and report runs."""

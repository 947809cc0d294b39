"""DataFrame-to-DataFrame operators: validation, dedupe, merge, joins and analytics."""

"""Reusable table operators: ordered scans, rule tagging, joins and allocation."""

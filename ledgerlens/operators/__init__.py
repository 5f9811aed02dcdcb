"""Reusable DataFrame operators: windows, joins, aggregates, hierarchy, layout."""

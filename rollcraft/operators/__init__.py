"""Reusable table operators: per-key selection, joins, ranks, graphs, geometry."""

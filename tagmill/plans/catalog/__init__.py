"""Book catalogs: loads, merges, reports and the links between books."""

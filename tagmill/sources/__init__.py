"""XML data sources: delivery tables, shared folders and bulk exports."""

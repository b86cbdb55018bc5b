"""Pre-load steps shared by all feeds: validation, record recovery, routing and the file ledger."""

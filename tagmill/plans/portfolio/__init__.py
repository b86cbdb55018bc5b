"""Stock portfolio jobs: loading, price history and holding change detection."""

"""Column functions for XML parsing, tree path access, casts, strings and timestamps."""

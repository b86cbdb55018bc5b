"""Pure-Python reference implementations of the jobs, independent of the library and written for clarity."""

from tests.brute_force import adhoc, catalog, documents, intake, meter, portfolio

__all__ = ["adhoc", "catalog", "documents", "intake", "meter", "portfolio"]

"""Generic DataFrame operators that take column names as arguments and contain no ballot logic."""

"""Data sinks: versioned table directories, catalog tables and pre-write validation."""

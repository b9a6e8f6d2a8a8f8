"""Data I/O: table schemas, JSON feeds, CSV import and export, and table storage."""

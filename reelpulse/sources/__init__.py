"""Table scans, payload parsing and sinks."""

"""Sources and sinks: project tables, landed TSV files, catalog tables."""

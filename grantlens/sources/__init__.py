"""Sources and sinks: raw extracts, delimited text, catalog tables, reports."""

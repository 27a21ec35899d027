"""Sources and sinks: spreadsheets, CSV, and tables in shared storage."""

"""Sources and sinks: input tables, CSV, workbooks, databases and the result store."""

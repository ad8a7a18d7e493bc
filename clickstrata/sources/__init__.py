"""Sources and sinks for clicks: input tables, the log, directories, catalog tables and the lake."""

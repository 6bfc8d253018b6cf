"""Sources and sinks: feed layouts, raw tables, landing files and stored tables."""

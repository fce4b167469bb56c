"""Data sources and sinks: input tables, stored tables and published chart files."""

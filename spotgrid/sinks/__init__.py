"""Output sinks: plain tables, CSV exports and stores updated by batch merges."""

"""Table sources and sinks: landed inputs, layered tables, compaction and generation."""

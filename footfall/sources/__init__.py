"""Reading raw tables, the versioned table store, and file sinks."""

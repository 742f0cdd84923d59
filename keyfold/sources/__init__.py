"""Table loading, generated sources, result sinks and clean ingest."""

"""Running versions of the counts and the record feed (Structured Streaming)."""

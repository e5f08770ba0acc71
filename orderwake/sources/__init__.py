"""Topic and table sources and sinks for the jobs."""

"""Output sinks: upserted tables, append-only logs, databases and message topics."""

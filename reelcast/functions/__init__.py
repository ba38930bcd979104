"""Row-level and aggregate column expressions that run in the JVM."""

"""Sources and sinks: declared-schema table scans, CSV reports, the allowlist file, JDBC."""

from commitwatch.sources.tables import Sources, read_source

__all__ = ["Sources", "read_source"]

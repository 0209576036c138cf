"""Sources and sinks: explicit schemas, table reads, zone writes and scans."""

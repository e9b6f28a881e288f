"""Sources and sinks: yearly tables, delimited files, JDBC, layer storage and literal rows."""

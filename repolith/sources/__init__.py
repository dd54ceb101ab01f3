"""Sources and sinks: landed tables, API pages, files, JDBC and live paging."""

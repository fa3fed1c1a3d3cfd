"""DataFrame operators: parsing, tumbling windows, ordered scans, lateness, co-group and user-function hooks."""

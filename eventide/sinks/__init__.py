"""Table sinks: append by column name, merge keeping the latest version, JDBC append."""

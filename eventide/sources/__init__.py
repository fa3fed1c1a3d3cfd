"""Reading the raw tables and the behaviour topic."""

"""Column functions: Java-style splitting, UTF-8 and JSON checks, strict time parsing and printing."""

"""Reading and writing tables: inputs, archives, saved lookups, exports and JDBC."""

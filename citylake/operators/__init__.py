"""DataFrame operators: parsing, extraction, lookups, merges, reports and checks."""

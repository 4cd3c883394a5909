"""Writers: tables, partition-level replacement, merges, file layouts and JDBC."""

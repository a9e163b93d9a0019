"""Writers: document store appends, CSV/JSON feeds, Parquet tables and JDBC tables."""

"""Writers for delimited reports, Parquet tables and incrementally loaded tables."""

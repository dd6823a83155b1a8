"""Where results go: published reports, Parquet and catalog tables, quarantines."""

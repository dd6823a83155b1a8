"""Where the corpus comes from: Parquet tables or a folder tree of text files."""

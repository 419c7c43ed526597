"""Writers for reports, tables and line-delimited text files."""

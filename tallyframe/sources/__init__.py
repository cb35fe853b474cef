"""Sources: CSV extracts as line tables or files, in standard or verbatim reading."""

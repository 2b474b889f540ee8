"""Input tables, table writes and the CSV line parser."""

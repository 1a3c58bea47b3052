"""Jobs over a folder of tables, each returning the DataFrame it reports."""

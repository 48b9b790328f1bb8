"""I/O for tables, the catalog, datasets, uploaded lists and result files."""

"""Reading and writing: table folders, CSV files, feature tables and model bundles."""

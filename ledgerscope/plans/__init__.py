"""End-to-end jobs over a folder of invoice tables."""

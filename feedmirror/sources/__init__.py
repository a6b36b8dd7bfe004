"""Readers and writers for the drop folder, XML, file-based tables, the catalog and relational databases."""

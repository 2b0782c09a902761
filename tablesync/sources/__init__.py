"""Data sources: directories of files and relational databases."""

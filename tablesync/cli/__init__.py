"""Command-line interface: ``python -m tablesync COMMAND``."""

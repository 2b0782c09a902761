"""Operators that move and transform data: loads, backfills, merges and table maintenance."""

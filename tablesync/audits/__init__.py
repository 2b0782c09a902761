"""Exact audit reports on sources, destinations and the discrepancies between them."""

"""Timeliness and consistency reports for dealers, the feed and delivery confirmations."""

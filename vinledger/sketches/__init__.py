"""Approximate analytics using compact sketches that can be persisted and merged."""

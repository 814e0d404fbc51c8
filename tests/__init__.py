"""Tests for the vinledger library."""

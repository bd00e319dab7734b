"""Readers for input tables and file deliveries, and low-level storage utilities."""

"""Readers and writers for files, the six record tables, raw deliveries and stored tables."""

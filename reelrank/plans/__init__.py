"""Whole jobs over a folder of service tables, composed from operators."""

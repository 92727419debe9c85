"""Readers that parse source tables and files into typed rows."""

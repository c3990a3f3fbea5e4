"""Readers: landed line tables and files into typed rows."""

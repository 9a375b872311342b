"""Readers that parse workbooks, CSV lines and JSON lines into typed rows."""

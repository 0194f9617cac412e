"""Readers for the message table, landed files and the click archive."""

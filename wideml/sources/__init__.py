"""Readers, validation with quarantine, and CSV reports."""

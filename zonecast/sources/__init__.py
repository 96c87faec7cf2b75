"""Readers of landed trip files and writers of the stored tables and reports."""

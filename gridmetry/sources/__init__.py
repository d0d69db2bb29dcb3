"""Readers of the input tables and writers of landed data and reports."""

"""Readers and writers: delivered tables, wide CSV sheets, study tables and reports."""

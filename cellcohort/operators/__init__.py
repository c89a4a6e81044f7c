"""Reusable DataFrame -> DataFrame building blocks of the study jobs."""

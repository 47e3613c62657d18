"""Readers for tables and delivered files, and output directories for job results."""

"""Data sources: landing tables, API responses, archived files and downloads."""

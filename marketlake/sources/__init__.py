"""Scans: input tables, ticker lists, landed archives, stored documents, replies."""

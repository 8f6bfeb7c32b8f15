"""Reusable table transforms."""

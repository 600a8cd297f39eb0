"""Reusable Column builders and DataFrame helpers."""

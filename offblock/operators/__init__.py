"""Reusable DataFrame transformations, generic over their grouping columns."""

"""Readers for the landing zone: listings, exercise feeds and member rows."""

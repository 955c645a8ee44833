"""Catalogue jobs as DataFrame plans: bronze, silver, gold, quality, analytics."""

"""Reusable DataFrame transformations from which all jobs and analyses are composed."""

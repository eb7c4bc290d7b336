"""Tests for the corpus operators. All texts, pages and toxic terms are synthetic."""

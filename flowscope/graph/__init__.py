"""Iterative algorithms on the device communication graph."""

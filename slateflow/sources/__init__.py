"""Readers and writers for the five tables of the ranking system."""

"""Readers for the inputs of a release."""

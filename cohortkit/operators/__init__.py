"""Reusable table operators: cohort selection, linkage, checks, profiles and sample logic."""

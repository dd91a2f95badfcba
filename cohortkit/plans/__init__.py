"""Whole jobs composed from operators: study releases, manifests and audits."""

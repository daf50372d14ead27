"""Preparing text for language models: filtering, near-duplicates, redaction, mixing, archives."""

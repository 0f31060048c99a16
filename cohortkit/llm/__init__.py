"""Preparing training text for language models: filtering, de-duplication, mixing, packing."""

"""Preparing text collections for training language models: search, labelling, filtering, mixing, encoding."""

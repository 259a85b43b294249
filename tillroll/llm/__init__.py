"""Preparing a text corpus for training: languages, copies, leaks, secrets, quality, tokens."""

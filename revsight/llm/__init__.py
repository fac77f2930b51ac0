"""Preparation of text, chat and vector data for language-model training.

One module per job; ``queries`` holds the ready-made runs over a folder of
tables.
"""

"""Preparing a text corpus for language-model training: filters, de-duplication, mixing, token files, archives."""

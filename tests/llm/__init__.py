"""Tests for the corpus operators. These also require the TOKENIZER_DIR environment variable."""

"""Operators that turn a table of documents into training data for language models.

``corpus`` defines their shared null and duplicate handling, and ``queries`` applies each operator to a directory
of tables. Nothing else in the library depends on this subpackage.
"""

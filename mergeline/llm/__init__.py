"""Operators that turn a document corpus into training data for language models.

Every operator takes DataFrames and returns DataFrames; :mod:`mergeline.llm.queries`
applies each to landed tables with production settings.
"""

"""Operators that prepare text for training language models.

Each module holds one operator as functions from DataFrame to DataFrame;
``queries`` applies them to a folder of tables.
"""

"""Corpus operators for preparing language-model training text.

Each module holds one operator over DataFrames of any columns; ``queries``
applies them to the stored tables.  Nothing else in the library imports this
package.
"""

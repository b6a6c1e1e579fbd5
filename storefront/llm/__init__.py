"""Operators that turn crawled text, pages and vectors into training data.

Each module holds one operator with its own interface; ``queries`` applies them
to the tables of one data folder.  Nothing else in the library imports this
package.
"""

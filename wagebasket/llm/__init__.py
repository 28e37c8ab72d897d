"""Operators that turn raw pages, documents and conversations into training data.

Each module implements all or part of a DataFrame operator. :mod:`wagebasket.llm.queries` applies
them to stored tables. The rest of the library does not depend on this package.
"""

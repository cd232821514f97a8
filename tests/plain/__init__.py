"""Brute-force reference implementations of the queries in pure Python, sharing no logic with the library.

Each takes the input tables as lists of dicts and returns the expected rows as dicts.
"""

from tests.plain import loads, pages, reports, search

REFERENCE_QUERIES = {
    query.__name__: query
    for module in (loads, pages, reports, search)
    for query in module.QUERIES
}

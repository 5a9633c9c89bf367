"""The shop's business logic, implemented as DataFrame transformations.

Each subpackage has a ``queries`` module with predefined reports over a data directory, and a ``sql`` directory with
the reference SQL that the tests validate them against.
"""

"""The jobs of each monitoring domain.

In every domain, the ``jobs`` module holds the entry points. They take the session, the ``source`` folder of
raw tables and, if they write, a ``target`` folder, which by default is a new one in the shared folder. The
other modules hold the domain's rules as functions from DataFrames to DataFrames.
"""

"""Ready-to-run queries: each is a function of a session and a folder of input tables that returns a DataFrame.

A plan only wires inputs and default parameters to the library. One that writes tables does so in a fresh scratch
folder and returns what it reads back, so the input folder is never changed. Beside each module of plans, a module
ending in ``_sql`` states the same results as DuckDB SQL, which the tests compare them with.
"""

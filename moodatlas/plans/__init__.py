"""Ready-made analyses of a data folder that holds the standard tables as ``NAME.parquet``.

Each takes the session and the folder and returns a DataFrame. The ``*_sql`` modules state the
same results in plain DuckDB SQL, by brute force where they can, as an independent check.
"""

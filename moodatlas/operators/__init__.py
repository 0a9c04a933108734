"""DataFrame-in, DataFrame-out operators.

Statistical operators take the name of a ``value`` column and the ``by`` columns to group by.
They exclude rows whose value is null, NaN or infinite, or whose group key is null, and return
null where a result is undefined. Grouping column names must not collide with result column names.
"""

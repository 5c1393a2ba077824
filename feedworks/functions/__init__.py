"""Column expressions that clean, parse and transform individual values.

Each function takes a column or a column name. Most reference their input only once, so they can be nested without
bloating the query plan. Transformations that need intermediate columns are in :mod:`feedworks.operators`.
"""

"""Row-level business rules.

Every function returns a Column, or a mapping of names to Columns for `withColumns`. A rule
without arguments reads the columns of the table that its module is named after. All are made
of built-in functions, so no row ever leaves the JVM.
"""

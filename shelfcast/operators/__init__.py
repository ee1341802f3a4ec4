"""Generic DataFrame operators, independent of the listing dataset.

Column names are passed as arguments and must be plain SQL identifiers; names that begin with an
underscore are reserved for temporary columns. Numeric values are expected to be finite or null.
Null keys are excluded from grouping. Functions named `fit_...` are fitted on a DataFrame and
return a `Step`, which can be applied to any DataFrame, saved and loaded.
"""

"""General-purpose ``DataFrame -> DataFrame`` operators, parameterized by keys, groups and thresholds.

Operators that compute statistics from their input scan it more than once. Pass them a stored table or the result of
:func:`featuretable.runtime.materialize` when the input is expensive to compute.
"""

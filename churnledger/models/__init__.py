"""Statistical and machine learning models.

Where possible, Spark first aggregates the data to a model's sufficient statistics: weighted
cells, risk-set sums or transition counts. The cost per iteration is then independent of the
number of customers.
"""

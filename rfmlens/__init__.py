"""rfmlens: customer analytics on marketplace order exports, built on Spark DataFrames.

The library cleans raw customer, order, payment and order-line exports, joins them into
an order fact table, scores every person on recency, frequency and monetary value against
exact quartiles, assigns segments, and answers filtered reporting queries on top.

Every operator is a pure ``DataFrame -> DataFrame`` function that composes with
``DataFrame.transform``; only the jobs in :mod:`rfmlens.plans` and :mod:`rfmlens.streaming`
write or trigger actions.
"""

from rfmlens.filters import ReportFilter

__all__ = ["ReportFilter"]

"""cardwatch: card-fraud analytics on Spark.

Loads raw card-payment exports (transactions, fraud labels, cardholders, cards,
merchant category codes), validates and cleans them, derives card, merchant and
timing risk features, rebalances the rare fraud class, trains and validates
tree ensembles with Spark ML, and reports metrics, curves and importances as
DataFrames.  Every step is a DataFrame transformation planned by Catalyst.
"""

__version__ = "0.1.0"

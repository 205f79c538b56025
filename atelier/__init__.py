"""atelier: a Spark-native sales warehouse for a marketplace of handmade goods.

The package stages site exports, consolidates them into a star schema
(three dimensions and an order fact), loads them incrementally with an audit
log, and builds a monthly report per craftsman plus a family of analytic
reports.  Every operator is a function from DataFrames to DataFrames so that
Catalyst plans, prunes and parallelises the whole job; I/O lives at the edges
in :mod:`atelier.sources`.
"""

__version__ = "0.1.0"

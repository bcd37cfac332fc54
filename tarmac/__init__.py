"""tarmac: flight-delay modelling on Spark.

A library of DataFrame operators (cleaning, category indexing, correlation
selection, range scaling, hash splitting, model training and evaluation) and
the flight-delay job built from them. Every operator takes and returns
DataFrames, never starts a session and never changes session settings.
"""

__version__ = "0.1.0"

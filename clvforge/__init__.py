"""clvforge: customer-lifetime-value analytics on Spark DataFrames.

The library turns retail invoice lines into cleaned customer-days, derives
recency / frequency / monetary features with a lifetime spend target, fits
probabilistic repeat-purchase and spend models, trains and scores Spark ML
regressors, and ingests delivered CSV feeds in batch or as a stream.

Every job is a declarative DataFrame plan; nothing row-level runs in Python
except small, vectorised helpers where Spark has no built-in function.
"""

from clvforge.config import DEFAULT_CONFIG, ClvConfig

__all__ = ["ClvConfig", "DEFAULT_CONFIG", "__version__"]

# Saved models count as outdated when this changes.
__version__ = "0.3.0"

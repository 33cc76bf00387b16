"""tillroll: commerce analytics for an online retailer, built on Spark DataFrames.

Layers: raw tables are read with fixed schemas (``sources``), cleaned as of a
fixed date (``operators.staging``), modelled into a star schema with a Type 2
customer history (``operators.dimensions`` / ``operators.facts``), analysed
(``operators.*``), checked (``operators.quality`` / ``operators.validation``) and
published as dashboard feeds (``operators.feeds``).  ``plans`` wires the layers
into named queries and build jobs; ``streaming`` keeps the session fact current
from a clickstream.
"""

from tillroll.config import AsOf, DEFAULT_AS_OF

__all__ = ["AsOf", "DEFAULT_AS_OF"]

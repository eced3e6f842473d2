"""Supply-chain lakehouse on Spark: from raw source files to a validated star schema, reports and models."""

import logging

__version__ = "0.1.0"

logging.getLogger(__name__).addHandler(logging.NullHandler())

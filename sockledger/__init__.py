"""Sales and purchase analytics for a hosiery retailer, built on Spark.

The library turns the raw sale and purchase streams (positional
``item;supplier;name;type;price;qty`` text landed from a message log) into
typed orders, pairs sales with purchases of the same item that happen within a
few seconds of each other, and reports revenue, expenses and profit: per order,
in total, per clock hour, as running histories and as leaders.  The catalog side
joins socks to their suppliers, decodes the JSON catalog feed, reprices socks
with their markups and validates bulk loads.

Every operator is a ``DataFrame -> DataFrame`` function, so one definition
serves batch jobs and Structured Streaming queries alike.  Input and output stay
at the edges (``sockledger.sources``), query wiring lives in
``sockledger.plans`` and the continuously running jobs in
``sockledger.streaming``.
"""

__version__ = "0.1.0"

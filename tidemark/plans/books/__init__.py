"""Order book analytics. A *snapshot* is a market's full order book at a point in time."""

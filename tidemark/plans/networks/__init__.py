"""Graph analysis of assets and markets: arbitrage, conversion routes and connectivity."""

"""Market analytics computed from valid ticks and the current version of each candle."""

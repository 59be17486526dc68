"""DataFrame operators: feed, tick and candle transformations, and skew-resistant primitives."""

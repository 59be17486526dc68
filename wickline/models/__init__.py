"""Models trained on ticks and candles.

Every fit is a series of Spark aggregations over all rows. Results collected to the driver have a
fixed size and are rounded so that models do not depend on task completion order.
"""

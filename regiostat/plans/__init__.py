"""Query plans: each takes (spark, folder of input tables) and returns a DataFrame.

They compose the operators over the raw inputs, so every result is derived
from the whole of the given tables.
"""

"""Prediction, recommendation and clustering models trained on warehouse data.

Prediction jobs train on data before a cut-off date and score the data after it, returning the
actual outcome alongside each prediction so that the model can be evaluated.
"""

CUTOFF = "2023-07-01"

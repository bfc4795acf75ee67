"""Next-word prediction model: an LSTM with a softmax over the output classes at each time step.

Spark handles data preparation, partitioning and aggregation. Only the per-batch numerical
computation runs in NumPy, inside Arrow tasks.
"""

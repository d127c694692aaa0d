"""Model training and scoring jobs using Spark ML.

Each job scans the large table once and aggregates rows with identical features into *cells*.
Training then iterates over these weighted cells, whose count does not grow with the data volume.
"""

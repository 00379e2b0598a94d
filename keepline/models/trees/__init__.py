"""Random forests and gradient-boosted trees, with multiple ensembles trained in shared passes over the data.

Spark ML fits one ensemble at a time, samples rows by their position in a partition, and densifies every vector.
Here an entire tuning grid shares each pass, vectors stay sparse, sampling is based on row hashes, and sums are
exact. A fit therefore depends only on the data and the hyperparameters. The results are standard Spark ML models.
"""

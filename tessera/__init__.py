"""tessera: grouping, similarity and recommendation jobs as Spark DataFrame plans.

The package turns raw rating, catalogue, post and point exports into typed tables,
then runs k-means over points and rating vectors, Jaccard k-medoids over short
texts, Pearson similar-item search and alternating-least-squares factorization on
top of them.  Every job is a declarative DataFrame plan; driver-side loops only
ever hold a bounded number of centres or medoids.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"

"""vela: classification, clustering and topic modelling over labelled feature tables on Spark.

The library reads labelled sparse vectors (from a curated examples table or from raw
LIBSVM text lines), validates and de-duplicates them, splits them reproducibly into
train and test parts, fits decision trees, random forests, Naive Bayes, k-means,
Gaussian mixtures and LDA per data set, and returns predictions, model parameters
and quality measures as ordinary DataFrames.
"""

__version__ = "0.1.0"

"""Latent Dirichlet allocation (LDA): topic inference for posts, model training and evaluation.

Spark ML's LDA cannot warm-start from saved weights, uses random initialisation during inference, and learns different
topics depending on input partitioning. The jobs need warm starts and reproducible results, so they run batch
variational Bayes (Blei, Ng and Jordan, 2003) as DataFrame jobs. ``mllib`` provides interoperability with Spark ML.
"""

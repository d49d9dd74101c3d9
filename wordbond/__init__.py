"""wordbond: collocation analytics on Spark.

Finds the word pairs that occur together more often than chance, decade by
decade, in large 2-gram count corpora, and counts words in free text. Every
step is a DataFrame transformation, so Catalyst plans the whole run and the
work spreads over the cluster.
"""

__all__ = ["session"]

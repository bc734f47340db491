"""The six model families.

A learner is a ``pyspark.ml`` estimator that trains on encoded rows (``codes``, ``numbers``, ``isfraud``) and whose
model adds a ``score`` column. ``Classifier`` chains feature extraction with a learner so that it accepts the
modelling table directly.
"""

"""Preparation of text and vector corpora for language-model training, as Spark jobs."""

"""Classifiers for the ticket tasks, built from MLlib pipelines.

Encodings and scaling are fitted on training rows and frozen into a
``SQLTransformer`` stage, so a saved ``PipelineModel`` scores new tickets
with exactly the train-time encoding, entirely inside the JVM.
"""

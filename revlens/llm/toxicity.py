"""Toxicity scores: averaged character n-gram vectors and a linear softmax.

Only character n-grams are used, no whole words, so that a misspelt insult
keeps most of the vectors of the insult itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from revlens.llm.subwords import SubwordModel, SubwordSettings, fit_classifier

TOXICITY = SubwordSettings(sizes=(3, 4, 5), whole_words=False)


def fit_toxicity(docs: DataFrame, labels: DataFrame, settings: SubwordSettings = TOXICITY) -> SubwordModel:
    """Learns ``toxic`` from labelled documents."""
    return fit_classifier(docs, labels, "toxic", settings)

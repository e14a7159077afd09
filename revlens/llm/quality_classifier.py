"""Quality scores: averaged vectors of hashed words and character n-grams, and a softmax."""

from __future__ import annotations

from pyspark.sql import DataFrame

from revlens.llm.subwords import SubwordModel, SubwordSettings, fit_classifier

QUALITY = SubwordSettings(sizes=(2, 3), whole_words=True, repeats=True)


def fit_quality(docs: DataFrame, labels: DataFrame, settings: SubwordSettings = QUALITY) -> SubwordModel:
    """Learns ``quality`` from labelled documents."""
    return fit_classifier(docs, labels, "quality", settings)

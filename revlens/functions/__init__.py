"""Column expressions shared by the jobs. All are built-in Spark functions, so
they stay inside whole-stage code generation."""

from revlens.functions.ratings import negative_label, parse_rating, sentiment
from revlens.functions.scores import class_probability, mean_of, threshold_label
from revlens.functions.split import split_bucket, split_side, is_training
from revlens.functions.text import cloud_words, strip_punctuation, text_length

__all__ = [
    "class_probability",
    "cloud_words",
    "is_training",
    "mean_of",
    "negative_label",
    "parse_rating",
    "sentiment",
    "split_bucket",
    "split_side",
    "strip_punctuation",
    "text_length",
    "threshold_label",
]

"""Naive Bayes text classification on Spark."""

from wordodds.classes import NEWS_CLASSES
from wordodds.operators.documents import tokenize
from wordodds.operators.evaluation import accuracy
from wordodds.operators.model import Model, NotConvergedError, UnusableModelError, train
from wordodds.operators.scoring import classify, score
from wordodds.plans.full_run import train_and_evaluate
from wordodds.sources.corpus import open_corpus, read_corpus
from wordodds.sources.layouts import MalformedLineError
from wordodds.sources.models import ModelStore, load_model, save_model
from wordodds.sources.scores import (
    read_predictions,
    read_scores,
    write_predictions,
    write_scores,
)

__all__ = [
    "NEWS_CLASSES",
    "MalformedLineError",
    "Model",
    "ModelStore",
    "NotConvergedError",
    "UnusableModelError",
    "accuracy",
    "classify",
    "load_model",
    "open_corpus",
    "read_corpus",
    "read_predictions",
    "read_scores",
    "save_model",
    "score",
    "tokenize",
    "train",
    "train_and_evaluate",
    "write_predictions",
    "write_scores",
]

"""Text scoring with a log-bilinear language model trained on the corpus.

``vocabulary`` counts words, ``network`` implements the model and noise-contrastive estimation,
``training`` distributes training across the cluster, and ``scoring`` computes each text's
log-probability. ``storage`` saves and loads models.
"""

from tidemark.llm.language_model.scoring import score_texts
from tidemark.llm.language_model.storage import load_model, save_model
from tidemark.llm.language_model.training import LanguageModel, train_model

__all__ = ["LanguageModel", "load_model", "save_model", "score_texts", "train_model"]

"""Parquet persistence for trained models, so that later sessions can score other corpora."""

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from tidemark.llm.language_model.network import Network
from tidemark.llm.language_model.training import LanguageModel
from tidemark.llm.language_model.vocabulary import FREQUENCY_SORT_KEYS, Vocabulary


def save_model(model: LanguageModel, path: str) -> None:
    """Write a model to a new directory. The word counts are written by the executors."""
    vocabulary = model.vocabulary
    network = model.network
    spark = vocabulary.counts.sparkSession
    summary = {
        "tokens": [vocabulary.tokens],
        "size": [vocabulary.size],
        "own_symbols": [vocabulary.own_symbols],
        "mass": [vocabulary.mass],
        "width": [network.width],
        "parameters": [network.parameters],
    }
    vocabulary.counts.write.parquet(f"{path}/counts")
    spark.createDataFrame(vocabulary.common).write.parquet(f"{path}/common")
    # Write this last so that a partially written model can't be loaded.
    spark.createDataFrame(pa.table(summary)).write.parquet(f"{path}/network")


def load_model(spark: SparkSession, path: str) -> LanguageModel:
    """Load a model written by ``save_model``. Its word counts are read lazily from ``path``."""
    summary = spark.read.parquet(f"{path}/network").first()
    counts_df = spark.read.parquet(f"{path}/counts")
    mass = np.array(summary.mass)
    common = spark.read.parquet(f"{path}/common").toArrow().sort_by(FREQUENCY_SORT_KEYS)
    return LanguageModel(
        Vocabulary(
            counts_df, summary.tokens, summary.size, common, summary.own_symbols, mass
        ),
        Network(
            mass / mass.sum(), summary.width, np.array(summary.parameters, np.float32)
        ),
    )

"""Helpers of the text operators' tests."""

import os

import pytest


@pytest.fixture(scope="session")
def vocabulary():
    from rostersync.llm.pieces import Vocabulary

    return Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a table of (doc_id, text) with a column whose name clashes with one that operators add."""
    def make(rows):
        return spark.createDataFrame([(i, t, "own") for i, t in rows], "doc_id bigint, text string, component string")
    return make

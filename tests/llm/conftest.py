import os
import sys

import pytest

sys.path.insert(0, os.path.join(os.path.dirname(__file__), "..", ".."))  # corpus_pipeline stands at the top


@pytest.fixture(scope="session")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: NULL, empty, white space, very long, copies, shared passages, and extra columns."""
    passage = " ".join(f"shared{i} passage words" for i in range(40))
    long = " ".join(f"w{i % 997}é" for i in range(60_000))
    texts = [None, "", " \t\n", "one", "Two words", long, f"{long} end", passage, f"Before. {passage} after",
             f"x{passage}y", "a " * 300, "b a " + "a " * 300, "the <|endoftext|> mark", "İΣ ÄÖ café", passage]
    return spark.createDataFrame([(i, t, i, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, id long, start string").repartition(3)

"""Memory of the arrays that tasks make from their texts."""

import tracemalloc

import numpy as np
import pyarrow as pa

from medrecon.llm.language_crf import FEATURES, LanguageModel, _posteriors, _split
from medrecon.llm.words import slices


def test_labelling_words_of_a_large_batch_needs_little_memory():
    # Made-up texts of 2 kB, 8 MB in all.
    texts = [" ".join(f"word{(i * 7 + j) % 5000}" for j in range(230)) for i in range(4000)]
    batch = pa.RecordBatch.from_arrays([pa.array(texts)], ["text"])
    model = LanguageModel(list("abcdef"), np.zeros((FEATURES, 6)), np.zeros((6, 6)))
    tracemalloc.start()
    rows = 0
    for piece in slices(batch):
        words = _split(piece.column("text"))
        rows += len(np.diff(words.rows))
        assert len(_posteriors(model.word_scores(words), words.rows, model.transitions)) == len(words.hashes)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows == len(texts)
    assert peak < 100 << 20

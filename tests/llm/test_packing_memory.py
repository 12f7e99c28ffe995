"""Memory of a packing task. All texts are made up for the test."""

import os
import random
import tracemalloc
from types import SimpleNamespace

import pyarrow as pa

from windcast.llm import packing


def test_packing_needs_little_memory_besides_the_texts(monkeypatch):
    """4 MB of text in one batch, with 50,000 different words."""
    monkeypatch.setattr(packing, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdefghijklmnoprstuvw", k=6)) for _ in range(50_000)]
    texts = [" ".join(draw.choices(words, k=600)) + "." for _ in range(1000)]
    batch = pa.record_batch([pa.array(range(1000), pa.int64()), pa.array(texts)], ["doc_id", "text"])
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tracemalloc.start()
    pieces = sum(sum(out.column("length").to_pylist()) for out in packing._pack_partition(iter([batch]), path, 4096, 2, 16))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert pieces > 601_000
    assert peak < 80 << 20

"""The packer's word lookup on texts with very many distinct words, made up for the test."""

import os

from countyscope.llm.packing import TOKENIZER_FILE, WordEncoder


def test_many_distinct_words_leave_the_lookup_small():
    encoder = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    texts = [" ".join(f"w{n}" for n in range(start, start + 100_000)).encode() for start in range(0, 700_000, 100_000)]
    for text in texts:
        last = encoder.encode([text], 1)[0]
    assert len(encoder.index) <= 600_000
    assert last.tolist() == encoder.tokenizer.encode(texts[-1].decode(), add_special_tokens=False).ids + [1]

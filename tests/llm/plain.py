"""Reference implementations and assertions shared across tests."""

import os
from collections import Counter

from tokenizers import Tokenizer

from tests.llm.corpora import words_of

EOS_TOKEN_ID = 2


def counts_by_hand(text: str | None) -> list[int]:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return [
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    ]


def vocabulary(filename: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def encode_texts(texts) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(vocabulary())
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, EOS_TOKEN_ID]
        for text in texts
    ]


def assert_contiguous(segments, max_seq_len: int) -> None:
    segments = segments.sort_values(["sequence_id", "offset"])
    end_offsets = segments.groupby("sequence_id").length.cumsum()
    assert (
        segments.offset == end_offsets - segments.length
    ).all() and end_offsets.max() <= max_seq_len

"""Encode batches of text as token ids within a single task."""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from formbook.llm.batches import (
    dictionary_encode_words,
    gather_and_concat_lists,
    text_slices,
)

_IDS_TYPE = pa.list_(pa.int32())
_WORDS_PER_CALL = 200
# Lowercase Latin letters, and ASCII punctuation except the apostrophe, which starts contractions.
_LETTERS = "a-zß-öø-ÿ"
_MARKS = r"!-&(-/:-@\[-`{-~"
_SIMPLE_WORD = f"^[A-ZÀ-ÖØ-Þ{_LETTERS}0-9{_MARKS}]+$"
_PLAIN_PART = f"[{_LETTERS}]+|[0-9]|[{_MARKS}]+"
_SPECIAL_TOKEN = r"<\|[A-Za-z]+\|>"
# Per-word encoding is used only if it matches full-text encoding on this text and on the added tokens.
_PROBE_TEXT = " Of the\n\nEND,\tit's  12 of Él, etc... the U.S. Mr.\r\n. #A1-b22|>$%x "


def make_text_encoder(tokenizer_json: str) -> Callable[[pa.Array], Iterator[pa.Array]]:
    """Return a function that encodes texts and yields their token id lists in small batches."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode_full = partial(_encode_full_texts, tokenizer)
    if not getattr(tokenizer.model, "end_of_word_suffix", None):
        return encode_full
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    encode_by_word = _WordEncoder(tokenizer).encode
    probe = pa.array([_PROBE_TEXT, *added_tokens])
    return (
        encode_by_word
        if list(encode_by_word(probe)) == list(encode_full(probe))
        else encode_full
    )


def _encode_full_texts(tokenizer: Tokenizer, texts: pa.Array) -> Iterator[pa.Array]:
    for chunk in text_slices(texts):
        encodings = (
            tokenizer.encode(text, add_special_tokens=False)
            for text in chunk.to_pylist()
        )
        yield pa.array([encoding.ids for encoding in encodings], _IDS_TYPE)


class _WordEncoder:
    """Fast path for tokenizers that discard case and whitespace: identical ids at a tenth of the cost.

    These tokenizers encode a word independently of its context, so each distinct word is encoded once.
    Runs of lowercase letters or of punctuation need no normalisation or splitting, so they are passed
    directly to the tokenizer's model.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._model_alone = Tokenizer(tokenizer.model)
        byte_level = ByteLevel(add_prefix_space=False, use_regex=False)
        self._model_alone.pre_tokenizer = Sequence([WhitespaceSplit(), byte_level])
        vocab = tokenizer.get_vocab()
        suffix = tokenizer.model.end_of_word_suffix
        self._ends_word = np.zeros(max(vocab.values()) + 1, bool)
        self._ends_word[
            [token_id for token, token_id in vocab.items() if token.endswith(suffix)]
        ] = True

    def encode(self, texts: pa.Array) -> Iterator[pa.Array]:
        """Encode texts into batches of token id lists."""
        words, *text_to_words = dictionary_encode_words(
            texts, pc.ascii_split_whitespace
        )
        pretokens, *word_to_pretokens = dictionary_encode_words(
            words, _pretokenize_simple_words
        )
        word_ids = gather_and_concat_lists(
            self._encode_parts(pretokens), *word_to_pretokens
        )
        return gather_and_concat_lists(pa.concat_arrays(list(word_ids)), *text_to_words)

    def _encode_parts(self, pretokens: pa.Array) -> pa.Array:
        needs_fallback = ~np.asarray(
            pc.match_substring_regex(pretokens, f"^(?:{_PLAIN_PART})$")
        )
        plain = pretokens.filter(~needs_fallback)
        fallback = pretokens.filter(needs_fallback)
        ids = pa.concat_arrays(
            [*self._encode_plain(plain), *_encode_full_texts(self._tokenizer, fallback)]
        )
        return ids.take(np.argsort(np.argsort(needs_fallback, kind="stable")))

    def _encode_plain(self, words: pa.Array) -> Iterator[pa.Array]:
        for start in range(0, len(words), _WORDS_PER_CALL):
            line = " ".join(
                words[start : start + _WORDS_PER_CALL].to_numpy(zero_copy_only=False)
            )
            ids = np.array(self._model_alone.encode_batch_fast([line])[0].ids, np.int32)
            yield pa.ListArray.from_arrays(
                np.append(0, np.flatnonzero(self._ends_word[ids]) + 1), ids
            )


def _pretokenize_simple_words(words: pa.Array) -> pa.Array:
    """Lowercase simple words and split them into letters, digits and punctuation; leave others unchanged."""
    is_special = pc.match_substring_regex(words, _SPECIAL_TOKEN)
    is_simple = pc.and_not(pc.match_substring_regex(words, _SIMPLE_WORD), is_special)
    delimited = pc.replace_substring_regex(
        pc.utf8_lower(words), f"[0-9]|[{_MARKS}]+", r" \0 "
    )
    return pc.ascii_split_whitespace(pc.if_else(is_simple, delimited, words))

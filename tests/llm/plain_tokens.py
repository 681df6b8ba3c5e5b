"""Sequential reference implementations of tokenisation and packing, used to verify the operators."""

from functools import cache

from tokenizers import Tokenizer

from formbook.llm.tokens import Vocabulary


@cache
def _tokenizer(vocabulary: Vocabulary) -> Tokenizer:
    return Tokenizer.from_str(vocabulary.definition)


def reference_pieces(rows, vocabulary: Vocabulary, capacity: int) -> list[tuple]:
    """Tokenise and chunk documents, returning (``doc_id``, start offset, token IDs) for each chunk."""
    chunks = []
    for doc_id, text, *_ in rows:
        encoding = _tokenizer(vocabulary).encode(text or "", add_special_tokens=False)
        token_ids = (*encoding.ids, vocabulary.end_id)
        chunks += [
            (doc_id, start, token_ids[start : start + capacity])
            for start in range(0, len(token_ids), capacity)
        ]
    return chunks


def reference_best_fit(lengths, capacity: int) -> list[int]:
    """Return the sorted sequence loads from best-fit decreasing bin packing, using a linear scan."""
    loads = []
    for length in sorted(lengths, reverse=True):
        best_fit_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_fit_load:
            loads.remove(best_fit_load)
        loads.append(best_fit_load + length)
    return sorted(loads)

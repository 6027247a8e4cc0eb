"""Encode and decode whole texts with a byte-pair vocabulary of words.

In the vocabularies meant here white space separates words and is dropped, so
each stretch between blanks encodes on its own.  Most stretches recur: a task
encodes every distinct one once and puts texts together from them.

A stretch longer than ``PIECE`` characters (an encoded blob, a script without
blanks) is encoded by tree concatenation: its halves are encoded on their own,
all leaves in parallel, and each join is repaired by re-encoding a window around
it.  Byte-pair encodings can be checked pair by pair: a sequence of tokens is the
encoding of its text if every two neighbours are the encoding of theirs.  So once
the window's tokens agree with the left half on one side and with the right half
on the other, cutting over at those tokens gives exactly the encoding of the
whole.  While they do not agree, the window doubles.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

#: Longest piece encoded in one go, first window either side of a join, and the
#: number of neighbouring tokens that must be equal for two encodings to agree.
PIECE, WINDOW, AGREE = 16_384, 64, 4
#: Characters encoded before their tokens are handed on, how many distinct stretches are
#: remembered between them, and the longest of these; they bound a task's memory (to
#: about 150 MB for the remembered), not what it encodes.
BATCH_CHARS, REMEMBERED, LONGEST = 1_000_000, 250_000, 64

Tokens = tuple[list[int], list[tuple[int, int]]]


@lru_cache(maxsize=2)
def tokenizer_from(definition: str):
    """The tokenizer a JSON definition describes, without truncation or padding."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _halves(start: int, end: int, limit: int):
    """Binary tree over ``[start, end)``: a leaf is a span, a node a pair of trees."""
    if end - start <= limit:
        return start, end
    middle = (start + end) // 2
    return [_halves(start, middle, limit), _halves(middle, end, limit)]


def _leaves(tree) -> list[tuple[int, int]]:
    return [tree] if isinstance(tree, tuple) else _leaves(tree[0]) + _leaves(tree[1])


def _shifted(encoding, by: int) -> Tokens:
    return encoding.ids, [(a + by, b + by) for a, b in encoding.offsets]


def _agreement(tokens: Tokens, window: Tokens, low: int, high: int) -> tuple[int, int] | None:
    """Where ``AGREE`` neighbours between characters ``low`` and ``high`` are equal in both."""
    runs = {}
    for at in range(len(window[0]) - AGREE + 1):
        if window[1][at][0] >= low and window[1][at + AGREE - 1][1] <= high:
            runs[tuple(zip(window[0][at:at + AGREE], window[1][at:at + AGREE]))] = at
    for at in range(len(tokens[0]) - AGREE + 1):
        if (found := runs.get(tuple(zip(tokens[0][at:at + AGREE], tokens[1][at:at + AGREE])))) is not None:
            return at, found
    return None


def _near(tokens: Tokens, low: int, high: int) -> tuple[int, Tokens]:
    """The tokens between two characters, and the index of the first."""
    starts = np.fromiter((a for a, _ in tokens[1]), np.int64, len(tokens[1]))
    first, last = np.searchsorted(starts, [low, high])
    return int(first), (tokens[0][first:last], tokens[1][first:last])


def _joined(text: str, left: Tokens, right: Tokens, start: int, join: int, end: int, tokenizer) -> Tokens:
    """Tokens of ``text[start:end]`` from those of the parts before and after ``join``."""
    reach = WINDOW
    while True:
        low, high = max(start, join - reach), min(end, join + reach)
        window = _shifted(tokenizer.encode(text[low:high], add_special_tokens=False), low)
        first, before = _near(left, low, join)
        second, after = _near(right, join, high)
        on_left = (0, 0) if low == start else _agreement(before, window, low, join)
        on_right = (len(after[0]), len(window[0])) if high == end else _agreement(after, window, join, high)
        if on_left and on_right:
            cut, resume = first + on_left[0], second + on_right[0]
            return tuple(left[i][:cut] + window[i][on_left[1]:on_right[1]] + right[i][resume:] for i in (0, 1))
        reach *= 2


def _concatenated(text: str, tree, leaves: Iterator, tokenizer) -> tuple[Tokens, int, int]:
    if isinstance(tree, tuple):
        return _shifted(next(leaves), tree[0]), *tree
    left, start, join = _concatenated(text, tree[0], leaves, tokenizer)
    right, _, end = _concatenated(text, tree[1], leaves, tokenizer)
    return _joined(text, left, right, start, join, end, tokenizer), start, end


def encode_unsplit(text: str, tokenizer, piece: int = PIECE) -> list[int]:
    """Token ids of one long text without blanks, by tree concatenation."""
    tree = _halves(0, len(text), piece)
    leaves = tokenizer.encode_batch([text[a:b] for a, b in _leaves(tree)], add_special_tokens=False)
    return _concatenated(text, tree, iter(leaves), tokenizer)[0][0]


def _encode_short(words: list[str], tokenizer) -> list[bytes]:
    """Packed ids of each of ``words``, which are encoded together as one text."""
    encoding = tokenizer.encode(" ".join(words), add_special_tokens=False)
    ends = np.cumsum([len(word) + 1 for word in words])
    cuts = 4 * np.searchsorted([start for start, _ in encoding.offsets], ends)
    packed = np.asarray(encoding.ids, "<u4").tobytes()
    return [packed[a:b] for a, b in zip([0, *cuts.tolist()], cuts.tolist())]


def encode_texts(texts: list[str], tokenizer, known: dict[str, bytes] | None = None,
                 piece: int = PIECE) -> list[bytes]:
    """Ids of every text as little-endian 32-bit integers, as encoding each in one go gives them.

    ``known`` keeps the ids of stretches of at most ``LONGEST`` characters between calls.
    """
    known = {} if known is None else known
    split = [text.replace("\n", " ").split(" ") for text in texts]
    if len(known) > REMEMBERED:
        known.clear()
    new = list({word for words in split for word in words}.difference(known))
    short = [word for word in new if len(word) <= piece]
    for at in range(0, len(short), 1000):
        known.update(zip(short[at:at + 1000], _encode_short(short[at:at + 1000], tokenizer)))
    for word in new:
        if len(word) > piece:
            known[word] = np.asarray(encode_unsplit(word, tokenizer, piece), "<u4").tobytes()
    encoded = [b"".join(map(known.__getitem__, words)) for words in split]
    for word in new:
        if len(word) > LONGEST:
            del known[word]
    return encoded


@lru_cache(maxsize=2)
def _known_stretches(definition: str) -> dict[str, bytes]:
    """What this process has encoded so far; later tasks go on with it."""
    return {}


@lru_cache(maxsize=2)
def _token_strings(definition: str) -> list[str]:
    tokenizer = tokenizer_from(definition)
    return [tokenizer.id_to_token(i) or "" for i in range(1 + max(tokenizer.get_vocab().values()))]


def decode_ids(ids: list[int], definition: str) -> str:
    """The text that ids stand for, special tokens included.

    A definition without a decoder puts blanks between its tokens' strings.
    """
    tokenizer = tokenizer_from(definition)
    if tokenizer.decoder is None:
        return " ".join(map(_token_strings(definition).__getitem__, ids))
    return tokenizer.decode(ids, skip_special_tokens=False)


def _in_turns(texts: pd.Series) -> Iterator[slice]:
    """Slices of rows with about ``BATCH_CHARS`` characters each."""
    start, chars = 0, 0
    for at, text in enumerate(texts):
        chars += len(text)
        if chars >= BATCH_CHARS:
            yield slice(start, at + 1)
            start, chars = at + 1, 0
    yield slice(start, len(texts))


def _applied(documents: DataFrame, tokenizer_file: str, id_col: str, text_col: str, columns: str, of_ids) -> DataFrame:
    """``id_col``, ``n_tokens`` and what ``of_ids`` makes of a document's packed ids."""
    definition = documents.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, known = tokenizer_from(definition.value), _known_stretches(definition.value)
        for batch in batches:
            ids, texts = batch[id_col], batch[text_col].fillna("")
            for rows in _in_turns(texts):
                encoded = encode_texts(list(texts.iloc[rows]), tokenizer, known)
                yield pd.DataFrame([(key, len(x) // 4, *of_ids(x, definition.value))
                                    for key, x in zip(ids.iloc[rows], encoded)], columns=names)

    kind = documents.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, n_tokens bigint, {columns}"
    names = [id_col, "n_tokens", *[column.split()[0] for column in columns.split(", ")]]
    return documents.select(id_col, text_col).mapInPandas(encode, schema)


def encode_documents(documents: DataFrame, tokenizer_file: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """``id_col, n_tokens, token_ids`` of every document.

    ``tokenizer_file`` is a definition in the tokenizers library's JSON format.
    A null text counts as empty and has no tokens.  Equal rows each return a row;
    other input columns are not read.
    """
    return _applied(documents, tokenizer_file, id_col, text_col, "token_ids array<int>",
                    lambda packed, _: (np.frombuffer(packed, "<i4"),))


def round_trip_digests(documents: DataFrame, tokenizer_file: str, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """``id_col, n_tokens, ids_sha256, decoded_sha256`` of every document.

    The first digest is over the ids as little-endian unsigned 32-bit integers,
    the second over the text decoded from them, special tokens included, in
    UTF-8.  Null texts, equal rows and other columns as in ``encode_documents``.
    """
    def digests(packed: bytes, definition: str) -> tuple[str, str]:
        decoded = decode_ids(np.frombuffer(packed, "<u4").tolist(), definition)
        return hashlib.sha256(packed).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()

    return _applied(documents, tokenizer_file, id_col, text_col, "ids_sha256 string, decoded_sha256 string", digests)

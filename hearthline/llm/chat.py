"""Encode conversations as token ids with a loss mask, aligned by byte offsets.

Each conversation is rendered and tokenized as a whole, exactly as the model will see it. Token
offsets and turn spans are both sorted, so binary search finds the tokens of each turn.

The turn template is ``<|turn|>role<|text|>text<|end|>``. The delimiters are special tokens, so no
token crosses a text boundary. Within roles and texts, backslashes are doubled and ``<|`` is escaped
with a backslash between its two characters, which prevents special token injection.
"""

import base64
import os
import re
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    collect_list,
    isnull,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_type

from hearthline.llm.batches import (
    CHUNK_BYTES,
    Texts,
    sizes_to_offsets,
    broadcast_model,
    slices_by_weight,
)
from hearthline.llm.expressions import with_struct_fields

TURN, TEXT, END = MARKS = ("<|turn|>", "<|text|>", "<|end|>")
DEFAULT_TOKENIZER = "byte_bpe_50k.tiktoken"
# Pre-tokenization regex for byte-level BPE. The group lets the engine match its alternatives in one
# automaton, and the bounded repeat keeps very long whitespace runs from overflowing its stack.
WORD_PATTERN = r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s{1,100000}(?!\S)|\s+"

_ESCAPE_PATTERN = re.compile(r"\\([\\|])")
_FORMATTED_TYPE = pa.struct(
    {
        "formatted": pa.string(),
        "input_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
    }
)
_DECODED_TYPE = pa.struct(
    {
        "turns": pa.list_(pa.struct({"role": pa.string(), "text": pa.string()})),
        "loss_text": pa.string(),
    }
)


class ChatTokenizer:
    """Byte-level BPE from a ``tiktoken`` rank file, with special tokens appended to the vocabulary."""

    def __init__(self, tokenizer_file: str | None = None):
        if not tokenizer_file and "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                "name a tokenizer file, or set TOKENIZER_DIR to the folder of one"
            )
        path = Path(
            tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        lines = map(bytes.split, path.read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        special_tokens = {
            token: token_id
            for token_id, token in enumerate(MARKS, max(ranks.values()) + 1)
        }
        self._bpe = tiktoken.Encoding(
            path.name,
            pat_str=WORD_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )
        id_to_token = {rank: token for token, rank in ranks.items()}
        id_to_token |= {
            token_id: token.encode() for token, token_id in special_tokens.items()
        }
        tokens = [
            id_to_token.get(token_id, b"") for token_id in range(self._bpe.n_vocab)
        ]
        self._tokens = pa.array(tokens, pa.large_binary())
        self._sizes = Texts.of(self._tokens).sizes.astype(np.int32)

    def encode(self, texts: Sequence[str]) -> tuple[pa.ListArray, np.ndarray]:
        """Return each text's token ids and each token's byte span in the concatenated texts."""
        ids_per_text = [
            self._bpe.encode_to_numpy(text, allowed_special="all") for text in texts
        ]
        ids = np.concatenate(ids_per_text).astype(np.int32)
        spans = sliding_window_view(sizes_to_offsets(self._sizes.take(ids)), 2)
        return (
            pa.ListArray.from_arrays(
                sizes_to_offsets(list(map(len, ids_per_text))), ids
            ),
            spans,
        )

    def decode(self, ids: pa.Array, offsets: np.ndarray) -> list[str]:
        """Decode each slice ``ids[offsets[i]:offsets[i + 1]]`` to a string."""
        tokens = Texts.of(self._tokens.take(ids))
        return [text.decode() for text in Texts(tokens.data, tokens.bounds[offsets])]


def format_conversations(
    turns: DataFrame,
    tokenizer_file: str | None = None,
    loss_roles: Sequence[str] = ("assistant",),
    loss_on_end: bool = False,
) -> DataFrame:
    """Return the ``formatted`` text, ``input_ids`` and ``loss_mask`` for each ``conv_id``.

    The mask covers the text of ``loss_roles`` turns, plus their end tokens if ``loss_on_end`` is
    set. ``tokenizer_file`` is passed to ``ChatTokenizer`` and defaults to one in ``TOKENIZER_DIR``.

    Only ``conv_id``, ``turn``, ``role`` and ``text`` are read. Rows are ordered by turn (nulls
    last), then by role and text, and are not deduplicated. A null role or text is treated as empty,
    and rows with a null id form one conversation. Nothing is truncated: each conversation becomes
    one output row and must fit in a task's memory. Empty input produces empty output.
    """

    def encode(tokenizer: ChatTokenizer, batch: pa.ListArray) -> Iterator[pa.Array]:
        turn_bytes = Texts.of(batch.flatten().field("text")).sizes + len("".join(MARKS))
        sizes = np.diff(sizes_to_offsets(turn_bytes)[_list_offsets(batch)])
        for rows in slices_by_weight(sizes, CHUNK_BYTES):
            yield _encode_conversations(tokenizer, batch[rows], loss_roles, loss_on_end)

    message_cols = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    sorted_turns = sort_array(
        collect_list(struct(isnull("turn"), "turn", *message_cols))
    )
    conversations_df = turns.groupBy("conv_id").agg(sorted_turns.alias("turns"))
    encoded = _make_tokenizer_udf(turns, tokenizer_file, encode, _FORMATTED_TYPE)(
        "turns"
    )
    return with_struct_fields(conversations_df, encoded).drop("turns")


def decode_conversations(
    formatted: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Add ``turns`` and ``loss_text`` columns, decoded from only the token ids and loss mask."""

    def decode(tokenizer: ChatTokenizer, batch: pa.StructArray) -> Iterator[pa.Array]:
        n_tokens = np.diff(_list_offsets(batch.field("input_ids")))
        for rows in slices_by_weight(n_tokens, CHUNK_BYTES // 4):
            ids, mask = batch[rows].flatten()
            offsets = _list_offsets(ids)
            ids = ids.flatten()
            mask = mask.flatten()
            masked_offsets = np.searchsorted(np.flatnonzero(mask), offsets)
            turns = map(parse_conversation, tokenizer.decode(ids, offsets))
            loss_texts = map(
                unescape, tokenizer.decode(ids.filter(mask), masked_offsets)
            )
            yield pa.array(list(zip(turns, loss_texts)), _DECODED_TYPE)

    decode_udf = _make_tokenizer_udf(formatted, tokenizer_file, decode, _DECODED_TYPE)
    return with_struct_fields(formatted, decode_udf(struct("input_ids", "loss_mask")))


def escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(r"\1", text) if "\\" in text else text


def render_conversation(turns: Sequence[tuple[str, str]]) -> tuple[str, np.ndarray]:
    """Render (role, text) turns, returning the string and the byte span of each turn's text."""
    segments = [
        segment
        for role, text in turns
        for segment in (TURN + escape(role) + TEXT, escape(text), END)
    ]
    end_offsets = np.cumsum(
        [len(segment.encode()) for segment in segments], dtype=np.int64
    )
    return "".join(segments), end_offsets.reshape(-1, 3)[:, :2]


def parse_conversation(formatted: str) -> list[tuple[str, str]]:
    """Parse a string produced by ``render_conversation`` back into (role, text) turns."""
    turns = (turn.removeprefix(TURN).split(TEXT) for turn in formatted.split(END)[:-1])
    return [(unescape(role), unescape(text)) for role, text in turns]


def token_overlap_mask(token_spans: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Return a mask of tokens that overlap any span. Both inputs are sorted [start, end) rows."""
    spans = spans[spans[:, 0] < spans[:, 1]]
    deltas = np.zeros(len(token_spans) + 1, np.int64)
    np.add.at(deltas, np.searchsorted(token_spans[:, 1], spans[:, 0], "right"), 1)
    np.add.at(deltas, np.searchsorted(token_spans[:, 0], spans[:, 1], "left"), -1)
    return deltas.cumsum()[:-1] > 0


def _encode_conversations(
    tokenizer: ChatTokenizer,
    conversations: pa.ListArray,
    loss_roles: Sequence[str],
    loss_on_end: bool,
) -> pa.Array:
    """Tokenize each conversation separately, then compute all masks over their concatenation."""
    turns = conversations.flatten()
    roles, texts = (
        turns.field(name).to_numpy(zero_copy_only=False) for name in ("role", "text")
    )
    rendered, spans = render_conversation(list(zip(roles, texts)))
    turn_offsets = np.r_[0, spans[:, 1] + len(END)]
    conv_texts = Texts(
        np.frombuffer(rendered.encode(), np.uint8),
        turn_offsets[_list_offsets(conversations)],
    )
    formatted = conv_texts.to_arrow(pa.large_string()).cast(pa.string())
    ids, token_spans = tokenizer.encode(formatted.to_numpy(zero_copy_only=False))
    spans = spans[[role in loss_roles for role in roles]] + (0, len(END) * loss_on_end)
    mask = pa.ListArray.from_arrays(ids.offsets, token_overlap_mask(token_spans, spans))
    return pa.StructArray.from_arrays([formatted, ids, mask], fields=_FORMATTED_TYPE)


def _list_offsets(lists: pa.ListArray) -> np.ndarray:
    return sizes_to_offsets(lists.value_lengths().to_numpy())


def _make_tokenizer_udf(
    df: DataFrame,
    tokenizer_file: str | None,
    convert: Callable,
    result_type: pa.DataType,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that concatenates the chunks from ``convert(tokenizer, batch)``.

    The tokenizer is broadcast, so executors do not need access to the file.
    """
    load_tokenizer = broadcast_model(df.sparkSession, ChatTokenizer(tokenizer_file))

    def process_batch(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(list(convert(load_tokenizer(), batch)))

    # Mark as nondeterministic so the optimizer does not duplicate the call for each field access.
    return arrow_udf(process_batch, from_arrow_type(result_type)).asNondeterministic()

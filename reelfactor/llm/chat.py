"""Format conversations as training text with a loss mask, using native Spark expressions.

Consecutive turns with the same role are merged into a block::

    <turn>user<text>Hello<text>Anyone there?</turn><turn>assistant<text>Yes</turn>

In roles and text, ``&`` is escaped as ``&amp;`` and ``<`` as ``&lt;``. This prevents delimiter
injection and lets the turns be parsed back losslessly.

Only the digests of split conversations need Python, because Spark has no incremental SHA-256.
"""

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    get,
    lit,
    octet_length,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from reelfactor.llm.corpus import materialise, text_or_empty
from reelfactor.operators.ordering import with_exclusive_cumsum

OPEN, TEXT, CLOSE = "<turn>", "<text>", "</turn>"
ESCAPES = [("&", "&amp;"), ("<", "&lt;")]

_TURN_SORT_COLUMNS = ["unnumbered", "turn", "role", "text"]
_COUNT_COLUMNS = ["n_turns", "loss_chars", "formatted_chars", "n_blocks"]

# Estimated overhead per turn, excluding its text. Also limits the number of turns per piece.
_TURN_BYTES = 2048


def format_conversations(
    turns: DataFrame, loss_role: str = "assistant", piece_bytes: int = 8 << 20
) -> DataFrame:
    """Return the ``formatted`` text of each conversation and the ``loss_spans`` to train on.

    Spans (zero-based ``start`` and ``length``, in code points) cover only text from ``loss_role``.
    A conversation larger than ``piece_bytes`` is never collected in a single task. It is split at
    turn boundaries into rows of about that size, flagged ``is_split`` and ordered by ``piece``.

    Turns are sorted by ``turn`` (nulls last), with ties broken by role and text. Duplicate rows are
    preserved. A null role or text is treated as empty, and rows with a null ``conv_id`` form one
    conversation. Other columns are ignored, and empty input returns no rows.
    """
    cleaned_turns = turns.select(
        "conv_id",
        col("turn").isNull().alias("unnumbered"),
        "turn",
        coalesce("role", lit("")).alias("role"),
        text_or_empty().alias("text"),
    )
    turn_bytes = (
        octet_length("text").cast("bigint") + octet_length("role") + _TURN_BYTES
    )
    conv_sizes = cleaned_turns.groupBy(col("conv_id").alias("long_id")).agg(
        F.sum(turn_bytes).alias("total")
    )
    long_ids = materialise(
        conv_sizes.filter(col("total") > piece_bytes).select("long_id")
    )
    if long_ids.isEmpty():
        return _format_pieces(cleaned_turns, lit(0), loss_role, is_split=False)

    join_condition = col("conv_id").eqNullSafe(col("long_id"))
    short_convs = cleaned_turns.join(long_ids, join_condition, "left_anti")
    long_convs = cleaned_turns.join(long_ids, join_condition, "left_semi")
    long_convs = with_exclusive_cumsum(
        long_convs, ["conv_id"], _TURN_SORT_COLUMNS, turn_bytes, "before"
    )
    return _format_pieces(short_convs, lit(0), loss_role, is_split=False).unionByName(
        _format_pieces(
            long_convs, floor(col("before") / piece_bytes), loss_role, is_split=True
        )
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text back into an array of ``role`` and ``text`` structs."""

    def parse_block(fields: Column) -> Column:
        role = _unescape_text(fields[0]).alias("role")
        texts = F.slice(fields, 2, size(fields))
        return transform(
            texts, lambda text: struct(role, _unescape_text(text).alias("text"))
        )

    blocks = array_remove(split(replace(formatted, lit(OPEN)), CLOSE), "")
    return flatten(
        transform(transform(blocks, lambda block: split(block, TEXT)), parse_block)
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Concatenate the text covered by the loss spans, without separators, and unescape it."""
    parts = transform(
        loss_spans, lambda span: formatted.substr(span.start + 1, span.length)
    )
    return _unescape_text(array_join(parts, ""))


def digest_conversations(pieces: DataFrame) -> DataFrame:
    """Compute counts and SHA-256 digests of each conversation's parsed turns and loss text.

    Per-piece digests can't be combined, so the pieces of a split conversation are sorted and
    hashed incrementally. The full text is never held in memory.
    """
    parsed = pieces.withColumn("turns", parse_turns(col("formatted")))
    newline = lit("\n")
    lines = transform(
        "turns", lambda turn: concat(turn.role, newline, turn.text, newline)
    )
    extracted = parsed.select(
        "conv_id",
        "piece",
        "is_split",
        array_join(lines, "").alias("turns"),
        extract_loss_text(col("formatted"), col("loss_spans")).alias("loss"),
        size("turns").cast("bigint").alias("n_turns"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
        "n_blocks",
    )
    extracted = extracted.withColumn("loss_chars", F.length("loss").cast("bigint"))
    unsplit_digests = extracted.filter(~col("is_split")).select(
        "conv_id",
        "n_turns",
        sha2("turns", 256).alias("turns_sha256"),
        "loss_chars",
        sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_blocks",
    )
    if pieces.filter("is_split").isEmpty():
        return unsplit_digests
    split_pieces = (
        extracted.filter("is_split")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "piece")
    )
    schema = unsplit_digests.select(
        "conv_id", *_COUNT_COLUMNS, "turns_sha256", "loss_sha256"
    ).schema
    return unsplit_digests.unionByName(
        split_pieces.mapInArrow(_accumulate_digests, schema)
    )


def _accumulate_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield total counts and digests per conversation from input sorted by id and piece."""
    pieces = (
        dict(zip(batch.column_names, row))
        for batch in batches
        for row in zip(*batch.columns)
    )
    for conv_id, conv_pieces in groupby(pieces, itemgetter("conv_id")):
        counts, hashers = dict.fromkeys(_COUNT_COLUMNS, 0), {
            "turns": sha256(),
            "loss": sha256(),
        }
        for piece in conv_pieces:
            for name in counts:
                counts[name] += piece[name].as_py()
            for name, hasher in hashers.items():
                hasher.update(piece[name].as_buffer())
        digests = {
            f"{name}_sha256": hasher.hexdigest() for name, hasher in hashers.items()
        }
        yield pa.RecordBatch.from_pylist([{"conv_id": conv_id} | counts | digests])


def _format_pieces(
    df: DataFrame, piece: Column, loss_role: str, is_split: bool
) -> DataFrame:
    turns = col("turns")

    def format_turn(turn: Column, index: Column) -> Column:
        """Escape a turn and add its delimiters, opening or closing a block on a role change."""
        same_role_as_prev = get(turns, index - 1).role.eqNullSafe(turn.role)
        same_role_as_next = get(turns, index + 1).role.eqNullSafe(turn.role)
        header = concat(lit(OPEN), _escape_text(turn.role), lit(TEXT))
        return struct(
            when(same_role_as_prev, TEXT).otherwise(header).alias("before"),
            _escape_text(turn.text).alias("text"),
            when(same_role_as_next, "").otherwise(CLOSE).alias("after"),
            (turn.role == loss_role).alias("learnt"),
        )

    turn_strings = transform(
        "parts", lambda part: concat(part.before, part.text, part.after)
    )
    block_ends = F.filter("parts", lambda part: part.after == CLOSE)
    return (
        df.groupBy("conv_id", piece.cast("bigint").alias("piece"))
        .agg(sort_array(collect_list(struct(*_TURN_SORT_COLUMNS))).alias("turns"))
        .withColumn("parts", transform(turns, format_turn))
        .select(
            "conv_id",
            "piece",
            lit(is_split).alias("is_split"),
            array_join(turn_strings, "").alias("formatted"),
            _loss_spans(col("parts")).alias("loss_spans"),
            size(block_ends).cast("bigint").alias("n_blocks"),
        )
    )


def _loss_spans(parts: Column) -> Column:
    def make_state(end: Column, spans: Column) -> Column:
        return struct(end.alias("end"), spans.alias("spans"))

    def update_state(acc: Column, part: Column) -> Column:
        start = acc.end + F.length(part.before)
        length = F.length(part.text)
        span = struct(start.alias("start"), length.alias("length"))
        spans = when(part.learnt, array_append(acc.spans, span)).otherwise(acc.spans)
        return make_state(start + length + F.length(part.after), spans)

    empty_spans = array().cast("array<struct<start: int, length: int>>")
    return aggregate(parts, make_state(lit(0), empty_spans), update_state).spans


def _escape_text(text: Column) -> Column:
    for raw, escaped in ESCAPES:
        text = replace(text, lit(raw), lit(escaped))
    return text


def _unescape_text(text: Column) -> Column:
    for raw, escaped in reversed(ESCAPES):
        text = replace(text, lit(escaped), lit(raw))
    return text

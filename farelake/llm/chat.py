r"""Format conversations as training windows that fit a token budget, with a loss mask.

Each turn is formatted as ``<|im_start|>ROLE\nTEXT<|im_end|>\n``. In roles and texts, backslashes are doubled and
``<|`` becomes ``<\|`` to prevent injection of markers or special tokens. ``unescape`` restores the original.

Long conversations are split into windows at turn boundaries. Each window repeats the system turn and some recent
history. Repeated turns are context only, so the loss mask covers every assistant text exactly once.

The unit of work is a *section* of a few dozen windows. Nearly all conversations fit in one section. Longer ones are
split using prefix sums over range partitions, so no task has to hold the entire conversation.
"""

import hashlib
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from farelake.errors import InputError
from farelake.functions.arrays import named_struct
from farelake.llm.batches import BATCH_BYTES, lengths_to_offsets, ship_library, slices
from farelake.llm.rows import clean_text_column
from farelake.llm.tokenizer import (
    LibraryTokenizer,
    create_batch_encoder,
    read_tokenizer_definition,
)
from farelake.operators.joins import lookup_join, materialise_lookup_table
from farelake.workspace import materialise

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
SYSTEM, ASSISTANT = "system", "assistant"
TURN = re.compile(
    f"{re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}", re.DOTALL
)
ESCAPE = re.compile(r"\\(.)", re.DOTALL)
BATCH_ROWS = 5_000
MAX_BUFFERED_WINDOWS = 64

RUNNING_SUMS = pa.schema(
    (name, pa.int64()) for name in ("tokens", "position", "before")
)
SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
WINDOWS = pa.schema(
    [
        *(
            (name, pa.int64())
            for name in ("conv_id", "first_turn", "n_turns", "n_repeated", "n_tokens")
        ),
        ("over_budget", pa.bool_()),
        ("is_last", pa.bool_()),
        ("text", pa.string()),
        ("loss_spans", SPANS),
    ]
)
DIGESTS = pa.schema(
    (name, pa.string() if name.endswith("sha256") else pa.int64())
    for name in (
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        "formatted_chars",
        "n_windows",
    )
)
WINDOWS_OR_DIGESTS = WINDOWS.append(pa.field("digest", pa.struct(DIGESTS)))


@dataclass(frozen=True)
class WindowBudget:
    """Limits on tokens per window, repeated history and windows per section."""

    max_tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512
    section_windows: int = 64

    def __post_init__(self):
        if (
            not 0 <= self.history_tokens < self.max_tokens
            or self.history_turns < 0
            or self.section_windows < 1
        ):
            raise InputError(
                "history must be from 0 to below max_tokens, and a section at least one window"
            )

    @property
    def section_tokens(self) -> int:
        """Section size in tokens. Each turn belongs to the section that contains its start offset."""
        return self.max_tokens * self.section_windows


def unescape(text: str) -> str:
    """Restore the original role or text from its escaped form in a window."""
    return ESCAPE.sub(lambda match: "\n" if match[1] == "n" else match[1], text)


def _escape(text: Column) -> Column:
    return F.replace(
        F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|")
    )


def _format_turn(role: Column, text: Column) -> Column:
    escaped_role = F.replace(_escape(role), F.lit("\n"), F.lit("\\n"))
    return F.concat(
        F.lit(TURN_START), escaped_role, F.lit("\n"), _escape(text), F.lit(TURN_END)
    )


def _with_running_sums(
    batches: Iterator[pa.RecordBatch], *, encoder: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Replace ``formatted`` with its token count and the number of preceding turns and tokens in the partition."""
    turn_offset = token_offset = 0
    for chunk in chain.from_iterable(map(slices, batches)):
        prefix_sums = token_offset + lengths_to_offsets(
            encoder.value.encode(chunk["formatted"]).value_lengths().to_numpy()
        )
        new_columns = [
            np.diff(prefix_sums),
            turn_offset + np.arange(len(chunk)),
            prefix_sums[:-1],
        ]
        passthrough = chunk.drop_columns("formatted")
        yield pa.record_batch(
            [*passthrough.columns, *map(pa.array, new_columns)],
            [*passthrough.column_names, *RUNNING_SUMS.names],
        )
        turn_offset = turn_offset + len(chunk)
        token_offset = prefix_sums[-1]


def _with_prefix_sums(turns: DataFrame, encoder: Broadcast) -> DataFrame:
    """Add each turn's ``position``, ``tokens``, token offset (``before``) and conversation total (``overall``).

    After one distributed sort, each task counts tokens and computes running sums for its partition. An offset table
    with one row per conversation and partition then adjusts those sums, which avoids shuffling the text again.
    """
    sort_keys = ["conversation", F.col("turn").asc_nulls_last(), "role"]
    join_keys = ["conversation", "block"]
    # Spark samples these keys to compute the range partition bounds, so they must be short.
    sorted_turns = (
        turns.repartitionByRange(*sort_keys, F.left("text", F.lit(32)))
        .sortWithinPartitions(*sort_keys, "text")
        .select("conversation", "role", "text", F.spark_partition_id().alias("block"))
    )
    formatted_turns = sorted_turns.withColumn(
        "formatted", _format_turn(F.col("role"), F.col("text"))
    )
    schema = StructType([*sorted_turns.schema, *from_arrow_schema(RUNNING_SUMS)])
    local_sums = materialise(
        formatted_turns.mapInArrow(partial(_with_running_sums, encoder=encoder), schema)
    )

    by_conversation = Window.partitionBy("conversation")

    def compute_offset(size: Column, running_sum: str) -> Column:
        return (
            F.sum(size).over(by_conversation.orderBy("block"))
            - size
            - F.min(running_sum)
        )

    offsets = local_sums.groupBy(*join_keys).agg(
        compute_offset(F.count("*"), "position").alias("turn_shift"),
        compute_offset(F.sum("tokens"), "before").alias("token_shift"),
        F.sum(F.sum("tokens")).over(by_conversation).alias("overall"),
    )
    adjusted_columns = {
        "position": F.col("position") + F.col("turn_shift"),
        "before": F.col("before") + F.col("token_shift"),
    }
    return lookup_join(local_sums, offsets, join_keys).withColumns(adjusted_columns)


def _assign_sections(
    turns: DataFrame, encoder: Broadcast, budget: WindowBudget
) -> DataFrame:
    """Add ``position`` and ``section``, copying turns as ``borrowed`` into later sections that need them as context."""
    indexed_turns = _with_prefix_sums(turns, encoder)
    is_system_prompt = (F.col("position") == 0) & (F.col("role") == SYSTEM)
    context_end = F.when(is_system_prompt, F.col("overall")).otherwise(
        F.col("before") + budget.history_tokens
    )
    first_section, last_section = (
        F.floor(offset / budget.section_tokens)
        for offset in (F.col("before"), context_end)
    )
    section_turns = indexed_turns.withColumn(
        "section", F.explode(F.sequence(first_section, last_section))
    )
    is_last = F.col("before") + F.col("tokens") == F.col("overall")
    return section_turns.withColumns(
        {"borrowed": F.col("section") != first_section, "is_last": is_last}
    )


def _build_sections(
    conversations: DataFrame, encoder: Broadcast, budget: WindowBudget
) -> DataFrame:
    """Return one row per section with its turns in order, preceded by any copied system turn and history."""
    conversation_key = named_struct(id=F.col("conv_id").cast("long")).alias(
        "conversation"
    )
    turns = conversations.select(
        conversation_key,
        "turn",
        clean_text_column("role").alias("role"),
        clean_text_column("text").alias("text"),
    )
    # A token is at least one byte, so only conversations over section_tokens bytes can span multiple sections.
    sizes = turns.groupBy("conversation").agg(
        F.sum(F.octet_length(_format_turn(turns.role, turns.text))).alias("bytes")
    )
    long_conversations = materialise_lookup_table(
        sizes.where(F.col("bytes") > budget.section_tokens).drop("bytes")
    )
    short_conv_turns, long_conv_turns = (
        lookup_join(turns, long_conversations, ["conversation"], how)
        for how in ("anti", "semi")
    )

    def build_turn_struct(turn: Column, index: Column) -> Column:
        return named_struct(
            position=F.coalesce(turn["position"], index),
            role=turn["role"],
            formatted=_format_turn(turn["role"], turn["text"]),
            borrowed=turn["borrowed"].eqNullSafe(True),
            is_last=F.coalesce(turn["is_last"], index == F.size("turns") - 1),
        )

    sortable_turn = F.struct(
        "position", F.isnull("turn"), "turn", "role", "text", "borrowed", "is_last"
    )
    return (
        short_conv_turns.unionByName(
            _assign_sections(long_conv_turns, encoder, budget), allowMissingColumns=True
        )
        .groupBy(F.col("conversation.id").alias("conv_id"), "section")
        .agg(F.sort_array(F.collect_list(sortable_turn)).alias("turns"))
        .select("conv_id", F.transform("turns", build_turn_struct).alias("turns"))
    )


def _with_token_counts(
    batches: Iterator[pa.RecordBatch], encoder: Broadcast
) -> Iterator[dict]:
    for chunk in (chunk for batch in batches for chunk in slices(batch)):
        token_counts = iter(
            encoder.value.encode(chunk["turns"].flatten().field("formatted"))
            .value_lengths()
            .to_pylist()
        )
        for section in chunk.to_pylist():
            yield section | {
                "turns": [
                    turn | {"tokens": next(token_counts)} for turn in section["turns"]
                ]
            }


def _iter_window_spans(
    turns: list[dict], available_tokens: int, budget: WindowBudget
) -> Iterator[tuple[list[dict], list[dict]]]:
    """Yield the history and new turns of each window, using binary search on the token prefix sums."""
    prefix_sums = list(accumulate((turn["tokens"] for turn in turns), initial=0))
    start = sum(turn["borrowed"] for turn in turns)
    while start < len(turns):
        history_budget = max(
            0, min(budget.history_tokens, available_tokens - turns[start]["tokens"])
        )
        history_start = max(
            bisect_left(prefix_sums, prefix_sums[start] - history_budget),
            start - budget.history_turns,
        )
        stop = max(
            bisect_right(prefix_sums, prefix_sums[history_start] + available_tokens)
            - 1,
            start + 1,
        )
        if stop < len(turns):
            # End on an assistant turn where possible, to keep each prompt with its response.
            stop = next(
                (
                    end
                    for end in range(stop, start, -1)
                    if turns[end - 1]["role"] == ASSISTANT
                ),
                stop,
            )
        yield turns[history_start:start], turns[start:stop]
        start = stop


def _build_window(
    context_turns: list[dict], new_turns: list[dict], budget: WindowBudget
) -> dict:
    token_count = sum(turn["tokens"] for turn in context_turns + new_turns)
    context = "".join(turn["formatted"] for turn in context_turns)
    starts = accumulate(
        (len(turn["formatted"]) for turn in new_turns), initial=len(context)
    )
    header_length = len(f"{TURN_START}{ASSISTANT}\n")
    return {
        "first_turn": new_turns[0]["position"],
        "n_turns": len(new_turns),
        "n_repeated": len(context_turns),
        "n_tokens": token_count,
        "over_budget": token_count > budget.max_tokens,
        "is_last": new_turns[-1]["is_last"],
        "text": context + "".join(turn["formatted"] for turn in new_turns),
        "loss_spans": [
            (start + header_length, start + len(turn["formatted"]) - len(TURN_END))
            for start, turn in zip(starts, new_turns)
            if turn["role"] == ASSISTANT
        ],
    }


def _section_windows(turns: list[dict], budget: WindowBudget) -> Iterator[dict]:
    system_turns = (
        turns[:1] if (turns[0]["position"], turns[0]["role"]) == (0, SYSTEM) else []
    )
    pending_system_turns = [turn for turn in system_turns if not turn["borrowed"]]
    available_tokens = budget.max_tokens - sum(turn["tokens"] for turn in system_turns)
    for history, new_turns in _iter_window_spans(
        turns[len(system_turns) :], available_tokens, budget
    ):
        yield _build_window(
            [] if pending_system_turns else system_turns + history,
            pending_system_turns + new_turns,
            budget,
        )
        pending_system_turns = []
    if pending_system_turns:
        yield _build_window([], pending_system_turns, budget)


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffer_size = [], 0
    for row in rows:
        buffer.append(row)
        buffer_size += len(row.get("text", ""))
        if buffer_size >= BATCH_BYTES or len(buffer) >= BATCH_ROWS:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffer_size = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def format_windows(
    conversations: DataFrame,
    tokenizer_path: str | None = None,
    budget: WindowBudget = WindowBudget(),
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per training window.

    A window's ``text`` contains ``n_repeated`` context turns followed by ``n_turns`` new turns. ``first_turn`` is the
    zero-based position of the first new turn in its conversation. ``loss_spans`` locates the new assistant texts as
    code point offsets. ``n_tokens`` is the sum of the per-turn token counts. Turns are never split: a turn that
    doesn't fit alongside the system turn gets its own window, flagged ``over_budget``. ``is_last`` flags the final
    window of a conversation.

    Null roles and texts are treated as empty strings. Null turn numbers sort last, ties are broken by role and text,
    and duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one conversation. Other columns
    are ignored, and empty input produces no windows.
    """
    spark = conversations.sparkSession
    definition = read_tokenizer_definition(spark, tokenizer_path)
    ship_library(spark)
    encoder = spark.sparkContext.broadcast(
        create_batch_encoder(LibraryTokenizer(definition), definition)
    )

    def build_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = (
            window | {"conv_id": section["conv_id"]}
            for section in _with_token_counts(batches, encoder)
            for window in _section_windows(section["turns"], budget)
        )
        yield from _to_record_batches(windows, WINDOWS)

    return _build_sections(conversations, encoder, budget).mapInArrow(
        build_windows, from_arrow_schema(WINDOWS)
    )


def _digest(conv_id: int | None, windows: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars", "n_windows"), 0)
    for window in windows:
        for role, text in TURN.findall(window["text"])[window["n_repeated"] :]:
            turns_hash.update(f"{unescape(role)}\n{unescape(text)}\n".encode())
            counts["n_turns"] += 1
        for span in window["loss_spans"]:
            target = unescape(window["text"][span["start"] : span["end"]])
            loss_hash.update(target.encode())
            counts["loss_chars"] += len(target)
        counts["formatted_chars"] += len(window["text"])
        counts["n_windows"] += 1
    return {
        "conv_id": conv_id,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
        **counts,
    }


def _group_by_conversation(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int | None, Iterator[dict]]]:
    rows = (
        row for batch in batches for chunk in slices(batch) for row in chunk.to_pylist()
    )
    return groupby(rows, itemgetter("conv_id"))


def _digest_complete_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Hash conversations whose windows are all contiguous in this partition, and pass other windows through."""
    for conv_id, windows in _group_by_conversation(batches):
        buffer = list(islice(windows, MAX_BUFFERED_WINDOWS))
        expected_starts = accumulate(
            (window["n_turns"] for window in buffer), initial=0
        )
        if buffer[-1]["is_last"] and all(
            window["first_turn"] == start
            for window, start in zip(buffer, expected_starts)
        ):
            yield {
                "conv_id": conv_id,
                "digest": _digest(conv_id, chain(buffer, windows)),
            }
        else:
            yield from chain(buffer, windows)


def _digest_remaining_conversations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[dict]:
    for conv_id, rows in _group_by_conversation(batches):
        first_row = next(rows)
        yield first_row["digest"] or _digest(conv_id, chain([first_row], rows))


def read_back(windows: DataFrame) -> DataFrame:
    r"""Parse windows and compute a digest per conversation, to verify that formatting lost or duplicated no data.

    ``turns_sha256`` covers ``ROLE\nTEXT\n`` for every turn, and ``loss_sha256`` covers the unescaped text in the loss
    spans. Windows are only shuffled for conversations that can't be hashed in their input partition. SHA-256 can't
    be partially aggregated, so one task streams over all windows of each such conversation, in constant memory.
    """

    def digest_before_shuffle(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from _to_record_batches(
            _digest_complete_conversations(batches), WINDOWS_OR_DIGESTS
        )

    def digest_after_shuffle(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from _to_record_batches(_digest_remaining_conversations(batches), DIGESTS)

    ship_library(windows.sparkSession)
    return (
        windows.select(*WINDOWS.names)
        .mapInArrow(digest_before_shuffle, from_arrow_schema(WINDOWS_OR_DIGESTS))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "first_turn")
        .mapInArrow(digest_after_shuffle, from_arrow_schema(DIGESTS))
    )

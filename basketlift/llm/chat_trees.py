"""Pack conversations into training sequences, deduplicating shared prefixes of turns.

Sorting conversations by their turns gives the depth-first traversal order of their prefix tree. Conversations are
hash-partitioned into bundles by id, and most are sorted and formatted within their bundle, since a prefix as common
as a system prompt occurs in every bundle. Only conversations that share a rarer prefix are shuffled again, into
groups that are adjacent in traversal order. Bundles and groups depend only on the input rows, so the output is
deterministic.
"""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from basketlift.functions.frames import require_columns, union_all
from basketlift.llm.bundles import store_and_release
from basketlift.llm.chat_template import ChatTokenizer, parse_turns, unescape
from basketlift.llm.words import sanitize_text
from basketlift.operators.ranking import rank_by_score
from basketlift.sources.scratch import materialize_columnar

SEQUENCES_SCHEMA = """
    input_ids array<int>, position_ids array<long>, loss_mask array<boolean>,
    nodes array<struct<start int, end int, n_conversations int, ancestors array<struct<start int, end int>>>>,
    conversations array<struct<conv_id long, part long, is_whole boolean, last_node int, previous_part long>>
"""
CONVERSATIONS_SCHEMA = """
    conv_id long, part long, is_whole boolean, formatted string, turns array<struct<role string, text string>>,
    loss_text string
"""
DIGESTS_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
LOSS_ROLE = "assistant"
ROWS_PER_BATCH = 32
BUNDLE_BYTES, MIN_BUNDLES = 1 << 20, 128
# A prefix is common if, on average, at least this many conversations per bundle start with it.
COMMON_PER_BUNDLE = 4
CONVERSATIONS_PER_GROUP = 512

Turn = tuple[str, str]


def format_conversations(
    turns_df: DataFrame,
    tokenizer: ChatTokenizer,
    max_tokens: int = 8192,
    max_turns: int = 1024,
) -> DataFrame:
    """Pack rows of `conv_id`, `turn`, `role` and `text` into prefix-tree sequences, one sequence per output row.

    - `input_ids` contains the tokens of each distinct turn of a tree once, in depth-first order.
    - `position_ids` are relative to each token's own conversation, and `loss_mask` is true for assistant text.
    - `nodes` are the turns, as token intervals. A token attends to its node's `ancestors` intervals and causally
      within its own node. `n_conversations` is the weight that reproduces the loss of the unmerged conversations.
    - `conversations` gives each conversation's last node, and whether it `is_whole` or one `part` of several.

    A sequence has at most `max_tokens` tokens unless a single conversation is longer; nothing is ever truncated. A
    conversation with more than about `max_turns` turns is split into parts, with each later part in its own
    sequence. In later parts, `position_ids` continue from the preceding part, identified by `previous_part`. Besides
    its `ancestors`, every token there attends to that part's last node and to everything that node attends to.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role and text, and
    duplicate rows are kept as repeated turns. Rows with a null id form a single conversation. Other columns are
    ignored, and empty input produces empty output.
    """
    require_columns(turns_df, ["conv_id", "turn", "role", "text"], "the conversations")
    tokenizer_bc = turns_df.sparkSession.sparkContext.broadcast(tokenizer)
    schema = _arrow_schema(SEQUENCES_SCHEMA)

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            _pack_sequences(_records(batches), tokenizer_bc.value, max_tokens), schema
        )

    def sort_depth_first(parts_df: DataFrame, tree_col: str) -> DataFrame:
        start_cols = F.lit(0).alias("first_position"), F.lit(None).cast("long").alias(
            "previous_part"
        )
        sorted_df = parts_df.withColumn(
            "path", F.transform("turns", _turn_hash)
        ).sortWithinPartitions(tree_col, "path", "name")
        return sorted_df.select(
            F.col(tree_col).alias("tree"), "name", "turns", *start_cols
        )

    assigned_df = _assign_turns_to_parts(turns_df, max_turns)
    first_parts_df = _group_first_parts(assigned_df.where("name.part = 0"))
    bundled_df = sort_depth_first(first_parts_df.where("group IS NULL"), "bundle")
    regrouped_df = sort_depth_first(
        first_parts_df.where("group IS NOT NULL").repartition("group"), "group"
    )
    split_parts_df = (
        assigned_df.where("NOT name.is_whole").groupBy("name").agg(_ordered_turns())
    )
    later_parts_df = _position_later_parts(split_parts_df, tokenizer_bc).withColumn(
        "tree", F.col("name")
    )
    return union_all(
        df.mapInArrow(pack_partition, SEQUENCES_SCHEMA)
        for df in (bundled_df, regrouped_df, later_parts_df)
    )


def read_conversations(sequences_df: DataFrame, tokenizer: ChatTokenizer) -> DataFrame:
    """Invert `format_conversations` by decoding the tokens that each conversation's last token attends to.

    Returns `conv_id`, `part`, `is_whole`, the `formatted` text, its `turns`, and the unescaped `loss_text` selected by
    the loss mask. A split conversation has one row per part, containing only that part's turns.
    """
    tokenizer_bc = sequences_df.sparkSession.sparkContext.broadcast(tokenizer)
    schema = _arrow_schema(CONVERSATIONS_SCHEMA)

    def decode_sequences(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns))
        return _to_record_batches(
            (
                conversation
                for row in rows
                for conversation in _decode_sequence(tokenizer_bc.value, *row)
            ),
            schema,
        )

    projected_df = sequences_df.select(
        "input_ids", "loss_mask", "nodes", "conversations"
    )
    return projected_df.mapInArrow(decode_sequences, CONVERSATIONS_SCHEMA)


def digest_conversations(parts_df: DataFrame) -> DataFrame:
    """Compute sizes and SHA-256 digests of the turns and loss text for each `conv_id` from `read_conversations`.

    Unsplit conversations are hashed before the shuffle. Split conversations are hashed incrementally in part order,
    so their full text is never held in memory at once.
    """
    schema = _arrow_schema(DIGESTS_SCHEMA)

    def digest_if_whole(text: Column) -> Column:
        return F.when(F.col("is_whole"), F.sha2(text, 256)).otherwise(text)

    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    part_stats_df = parts_df.select(
        "conv_id",
        "part",
        "is_whole",
        F.size("turns").alias("n_turns"),
        F.length("loss_text").alias("loss_chars"),
        F.length("formatted").alias("formatted_chars"),
        digest_if_whole(F.array_join(lines, "")).alias("said"),
        digest_if_whole(F.col("loss_text")).alias("learned"),
    )
    sorted_df = part_stats_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return sorted_df.mapInArrow(
        lambda batches: _to_record_batches(_compute_digests(_records(batches)), schema),
        DIGESTS_SCHEMA,
    )


def _assign_turns_to_parts(turns_df: DataFrame, max_turns: int) -> DataFrame:
    """Return each `turn` with its part key `name`, a struct of `conv_id`, `part` and `is_whole`.

    Turn numbers are bucketed into bands, and conversations are split at band boundaries using per-band counts, which
    avoids fully sorting a huge conversation. Only bands overfilled by null or duplicate turn numbers are range-sorted
    and split internally.
    """
    text_cols = [sanitize_text(name).alias(name) for name in ("role", "text")]
    band_key = F.struct(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.floor(F.col("turn") / max_turns).alias("band"),
    )
    keyed_df = turns_df.select(
        band_key.alias("place"),
        F.struct(F.isnull("turn").alias("last"), "turn", *text_cols).alias("turn"),
    )
    conv_window = Window.partitionBy("place.conv_id")
    is_overfull = F.col("count") > max_turns
    turn_offset = F.sum("count").over(
        conv_window.orderBy(F.asc_nulls_last("place.band"))
    ) - F.col("count")
    bands_df = (
        keyed_df.groupBy("place")
        .count()
        .select("place", turn_offset.alias("earlier"), is_overfull.alias("is_overfull"))
    )
    is_split = F.bool_or(F.col("is_overfull") | (F.col("earlier") >= max_turns)).over(
        conv_window
    )
    split_bands_df = store_and_release(
        bands_df.withColumn("is_cut", is_split).where("is_cut").drop("is_cut")
    )

    joined_df = keyed_df.join(split_bands_df, "place", "left")
    if not split_bands_df.where("is_overfull").isEmpty():
        ranked_df = rank_by_score(
            joined_df.where("is_overfull"), "earlier", key="turn", by=["place"]
        )
        overfull_df = ranked_df.withColumn(
            "earlier", F.expr("earlier + rank - 1")
        ).select(*joined_df.columns)
        joined_df = joined_df.where("is_overfull IS NOT TRUE").union(overfull_df)
    part = F.coalesce(F.expr(f"earlier DIV {max_turns}"), F.lit(0))
    part_key = F.struct(
        "place.conv_id", part.alias("part"), F.isnull("earlier").alias("is_whole")
    )
    return joined_df.select(part_key.alias("name"), "turn")


def _group_first_parts(turns_df: DataFrame) -> DataFrame:
    """Return each conversation's `name` and `turns`, partitioned by `bundle`, with its target `group`, if any.

    Group assignments are computed from turn hashes and sent to the bundles in the same shuffle as the turns.
    """
    hashed_turn = F.struct(
        "turn.last", "turn.turn", _turn_hash(F.col("turn")).alias("hash")
    )
    path = F.sort_array(F.collect_list(hashed_turn))["hash"]
    size = F.sum(F.octet_length("turn.text") + 64)
    paths_df = store_and_release(
        turns_df.groupBy("name").agg(path.alias("path"), size.alias("size"))
    )
    n_bundles = max(
        MIN_BUNDLES,
        math.ceil((paths_df.agg(F.sum("size")).first()[0] or 0) / BUNDLE_BYTES),
    )

    prefix_hashes = F.explode(
        F.transform("path", lambda _, depth: F.xxhash64(F.slice("path", 1, depth + 1)))
    )
    prefixes_df = paths_df.select("name", prefix_hashes.alias("opening"))
    rare_prefixes_df = (
        prefixes_df.groupBy("opening")
        .count()
        .where(F.col("count").between(2, COMMON_PER_BUNDLE * n_bundles - 1))
    )
    rare_paths_df = store_and_release(
        paths_df.join(
            prefixes_df.join(rare_prefixes_df, "opening", "left_semi"),
            "name",
            "left_semi",
        )
    )
    ranked_df = rank_by_score(
        rare_paths_df.select(
            F.lit(0).alias("score"), F.struct("path", "name").alias("step")
        ),
        key="step",
    )
    groups_df = ranked_df.select(
        "step.name", F.expr(f"(rank - 1) DIV {CONVERSATIONS_PER_GROUP}").alias("group")
    )

    bundled_df = union_all([turns_df, groups_df]).withColumn(
        "bundle", F.pmod(F.xxhash64("name"), F.lit(n_bundles))
    )
    return (
        bundled_df.repartition("bundle")
        .groupBy("bundle", "name")
        .agg(_ordered_turns(), F.max("group").alias("group"))
    )


def _ordered_turns() -> Column:
    sorted_turns = F.sort_array(F.collect_list("turn"))
    return F.transform(
        sorted_turns, lambda turn: turn.dropFields("last", "turn")
    ).alias("turns")


def _turn_hash(turn: Column) -> Column:
    return F.xxhash64(turn["role"], turn["text"])


def _position_later_parts(
    parts_df: DataFrame, tokenizer_bc: Broadcast[ChatTokenizer]
) -> DataFrame:
    """Return all but the first part of each conversation, with `first_position` and `previous_part` added.

    Only the per-part token counts are shuffled to compute the running total.
    """

    def count_tokens(turn_lists: pa.Array) -> pa.Array:
        counts = (
            sum(
                len(tokenizer_bc.value.encode_turn(**turn)[0]) for turn in turns.as_py()
            )
            for turns in turn_lists
        )
        return pa.array(counts, pa.int64())

    token_counts_df = materialize_columnar(
        parts_df.select(
            "name", F.arrow_udf(count_tokens, "long")("turns").alias("n_tokens")
        )
    )
    part_window = Window.partitionBy("name.conv_id").orderBy("name.part")
    offsets_df = token_counts_df.select(
        "name",
        (F.sum("n_tokens").over(part_window) - F.col("n_tokens")).alias(
            "first_position"
        ),
        F.lag("name.part").over(part_window).alias("previous_part"),
    )
    return parts_df.join(offsets_df.where("previous_part IS NOT NULL"), "name")


@dataclass
class _SequenceBuilder:
    """Builder for one packed sequence. `path` holds the (turn, node index) pairs of the last conversation added."""

    input_ids: list[int] = field(default_factory=list)
    position_ids: list[int] = field(default_factory=list)
    loss_mask: list[bool] = field(default_factory=list)
    nodes: list[dict] = field(default_factory=list)
    conversations: list[dict] = field(default_factory=list)
    path: list[tuple[Turn, int]] = field(default_factory=list)

    def add(
        self, conversation: dict, tokenizer: ChatTokenizer, max_tokens: int
    ) -> bool:
        """Add a conversation, reusing its common prefix with the previous one. Return False if it does not fit."""
        turns = [(turn["role"], turn["text"]) for turn in conversation["turns"]]
        max_shared = min(len(turns), len(self.path))
        n_shared = next(
            (
                depth
                for depth in range(max_shared)
                if turns[depth] != self.path[depth][0]
            ),
            max_shared,
        )
        branch = [(turn, *tokenizer.encode_turn(*turn)) for turn in turns[n_shared:]]
        # Conversations also count against `max_tokens`, which bounds the list even when they add no new tokens.
        size = max(
            len(self.input_ids) + sum(len(tokens) for _, tokens, _ in branch),
            len(self.conversations) + 1,
        )
        if self.conversations and size > max_tokens:
            return False
        del self.path[n_shared:]
        for turn, tokens, text_range in branch:
            self._append_node(turn, tokens, text_range, conversation["first_position"])
        for _, node_index in self.path:
            self.nodes[node_index]["n_conversations"] += 1
        links = {
            "last_node": self.path[-1][1],
            "previous_part": conversation["previous_part"],
        }
        self.conversations.append(conversation["name"] | links)
        return True

    def _append_node(
        self, turn: Turn, tokens: list[int], text_range: range, first_position: int
    ) -> None:
        ancestors = (
            _attention_intervals(self.nodes[self.path[-1][1]]) if self.path else []
        )
        start = len(self.input_ids)
        prefix_len = sum(interval["end"] - interval["start"] for interval in ancestors)
        loss_range = text_range if turn[0] == LOSS_ROLE else range(0)
        self.input_ids += tokens
        self.position_ids += range(
            first_position + prefix_len, first_position + prefix_len + len(tokens)
        )
        self.loss_mask += (
            [False] * loss_range.start
            + [True] * len(loss_range)
            + [False] * (len(tokens) - loss_range.stop)
        )
        self.path.append((turn, len(self.nodes)))
        self.nodes.append(
            {
                "start": start,
                "end": start + len(tokens),
                "n_conversations": 0,
                "ancestors": ancestors,
            }
        )


def _pack_sequences(
    conversations: Iterable[dict], tokenizer: ChatTokenizer, max_tokens: int
) -> Iterator[dict]:
    """Pack each `tree` into its own sequences, so the output does not depend on which trees share a task."""
    for _, tree_conversations in groupby(
        conversations, lambda conversation: conversation["tree"]
    ):
        builder = _SequenceBuilder()
        for conversation in tree_conversations:
            while not builder.add(conversation, tokenizer, max_tokens):
                yield vars(builder)
                builder = _SequenceBuilder()
        yield vars(builder)


def _attention_intervals(node: dict) -> list[dict]:
    """Return the token intervals of a node and its ancestors, merging adjacent intervals."""
    *preceding, last = node["ancestors"] or [
        {"start": node["start"], "end": node["start"]}
    ]
    if last["end"] == node["start"]:
        return [*preceding, {"start": last["start"], "end": node["end"]}]
    return [*preceding, last, {"start": node["start"], "end": node["end"]}]


def _decode_sequence(
    tokenizer: ChatTokenizer, *sequence: pa.ListScalar
) -> Iterator[dict]:
    input_ids, loss_mask = (
        scalar.values.to_numpy(zero_copy_only=False) for scalar in sequence[:2]
    )
    nodes, conversations = (scalar.as_py() for scalar in sequence[2:])
    for conversation in conversations:
        intervals = _attention_intervals(nodes[conversation["last_node"]])
        attended = np.concatenate(
            [np.arange(interval["start"], interval["end"]) for interval in intervals]
        )
        formatted, loss_text = (
            tokenizer.decode(input_ids[indices].tolist())
            for indices in (attended, attended[loss_mask[attended]])
        )
        yield conversation | {
            "formatted": formatted,
            "turns": parse_turns(formatted),
            "loss_text": unescape(loss_text),
        }


def _compute_digests(parts: Iterable[dict]) -> Iterator[dict]:
    for conv_id, conv_parts in groupby(parts, lambda part: part["conv_id"]):
        sizes, hashers = Counter(), {
            "said": hashlib.sha256(),
            "learned": hashlib.sha256(),
        }
        for part in conv_parts:
            sizes.update(
                {
                    name: part[name]
                    for name in ("n_turns", "loss_chars", "formatted_chars")
                }
            )
            for name, hasher in hashers.items():
                hasher.update(part[name].encode())
        turns_digest, loss_digest = (
            part[name] if part["is_whole"] else hasher.hexdigest()
            for name, hasher in hashers.items()
        )
        yield {
            "conv_id": conv_id,
            "turns_sha256": turns_digest,
            "loss_sha256": loss_digest,
            **sizes,
        }


def _arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def _records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), ROWS_PER_BATCH):
            yield from batch.slice(start, ROWS_PER_BATCH).to_pylist()


def _to_record_batches(
    records: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    return (
        pa.RecordBatch.from_pylist(list(chunk), schema)
        for chunk in batched(records, ROWS_PER_BATCH)
    )

"""Fill-in-the-middle (FIM) transform: move the middle of a text to its end so a causal model learns infilling.

The PSM and SPM formats follow Bavarian et al., "Efficient training of language models to fill in the middle" (2022).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import astuple, dataclass
from functools import reduce
from itertools import permutations, product
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlift.errors import InputError
from basketlift.functions.frames import require_columns
from basketlift.llm.arrays import list_offsets, to_structs
from basketlift.llm.skip_list import SkipLists
from basketlift.llm.words import sanitize_text, iter_text_chunks

PLAIN = "plain"
# Order of the parts in each FIM format.
PART_ORDER_BY_FORM = {
    "psm": ("prefix", "suffix", "middle"),
    "spm": ("suffix", "prefix", "middle"),
}
RESULT_COLUMNS = ("text", "form", "n_units", "prefix_chars", "middle_chars")


def _is_space(characters: np.ndarray) -> np.ndarray:
    return (characters == 0x20) | ((characters >= 0x09) & (characters <= 0x0D))


# Unit boundary predicates, given the lead bytes of two adjacent characters. A word includes its leading whitespace.
UNIT_ENDS: dict[str, Callable[[np.ndarray, np.ndarray], np.ndarray]] = {
    "word": lambda before, after: ~_is_space(before) & _is_space(after),
    "line": lambda before, after: before == ord("\n"),
    "character": lambda before, after: np.ones(len(before), bool),
}


@dataclass(frozen=True)
class Sentinels:
    """Tokens that mark the start of each part. None may contain or overlap another, or adjacent text could form one."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        markers = astuple(self)
        is_nested = any(inner in outer for inner, outer in permutations(markers, 2))
        tails = (
            marker[start:] for marker in markers for start in range(1, len(marker))
        )
        if is_nested or any(
            marker.startswith(tail) for tail, marker in product(tails, markers)
        ):
            raise InputError(
                f"the sentinels {markers} must not be empty, nor contain or overlap each other"
            )


def fill_in_middle(
    docs: DataFrame,
    percent: int = 50,
    spm_percent: int = 80,
    unit: str = "word",
    seed: int = 42,
    sentinels: Sentinels = Sentinels(),
) -> DataFrame:
    """Apply FIM to `percent`% of the texts, using SPM (suffix first) for `spm_percent`% of those and PSM otherwise.

    Returns every row with the new `text`, its `form`, its unit count `n_units`, and the prefix and middle lengths in
    code points, `prefix_chars` and `middle_chars` (null for plain texts). `restore_text` inverts the transform.

    Both split points are sampled uniformly from the unit boundaries, so a part may be empty. A unit is a 'word' with
    its leading ASCII whitespace, a 'line' or a 'character'; any trailing remainder counts as one more unit. The
    split points and form are derived from the SHA-256 of `<seed>:<doc_id>`. No shuffle is required.

    Null text is treated as empty. A text stays plain if it is empty, contains a sentinel or has a null id. Texts are
    never truncated, duplicate rows get identical results, and empty input produces empty output. Other columns pass
    through unless their name collides with a result column.
    """
    require_columns(docs, ["doc_id", "text"], "the documents")
    if unit not in UNIT_ENDS or not (0 <= percent <= 100 and 0 <= spm_percent <= 100):
        raise InputError(
            f"need percentages from 0 to 100, and one of the units {', '.join(UNIT_ENDS)}"
        )
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    passthrough = F.struct("*").dropFields("text").alias("row")
    hashed = docs.select(
        passthrough, sanitize_text("text").alias("text"), digest.alias("hex")
    )
    draw_a, draw_b, fim_draw, spm_draw = (
        F.conv(F.substring("hex", 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)
    )

    text = F.col("text")
    is_eligible = (text != "") & ~reduce(or_, map(text.contains, astuple(sentinels)))
    fim_form = F.when(spm_draw % 100 < spm_percent, "spm").otherwise("psm")
    form = F.when(is_eligible & (fim_draw % 100 < percent), fim_form).otherwise(PLAIN)
    with_splits = hashed.select(
        "row",
        "text",
        form.alias("form"),
        _choose_split_points(text, draw_a, draw_b, unit).alias("cuts"),
    )

    start = F.col("cuts.start")
    end = F.col("cuts.end")
    is_fim = F.col("form") != PLAIN
    parts = {
        "prefix": F.left(text, start),
        "middle": F.substr(text, start + 1, end - start),
        "suffix": F.substr(text, end + 1),
    }
    marked_parts = {
        name: F.concat(F.lit(getattr(sentinels, name)), part)
        for name, part in parts.items()
    }
    return with_splits.select(
        *(
            F.col("row")[name].alias(name)
            for name in docs.drop(*RESULT_COLUMNS).columns
        ),
        _select_by_form(
            F.col("form"), lambda order: F.concat(*map(marked_parts.get, order)), text
        ).alias("text"),
        "form",
        "cuts.n_units",
        F.when(is_fim, start).cast("long").alias("prefix_chars"),
        F.when(is_fim, end - start).cast("long").alias("middle_chars"),
    )


def restore_text(
    text: Column, form: Column, sentinels: Sentinels = Sentinels()
) -> Column:
    """Reconstruct the original text from the `text` and `form` columns produced by `fill_in_middle`."""

    def reassemble(order: tuple[str, ...]) -> Column:
        markers = [getattr(sentinels, name) for name in order]
        parts = {
            name: F.substring_index(text, marker, -1)
            for name, marker in zip(order, markers)
        }
        parts |= {
            name: F.substring_index(parts[name], next_marker, 1)
            for name, next_marker in zip(order, markers[1:])
        }
        return F.concat(parts["prefix"], parts["middle"], parts["suffix"])

    return _select_by_form(form, reassemble, text)


def split_units(texts: pa.Array, unit: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the unit lengths in code points, flattened across all texts, and the number of units per text."""
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(texts)], texts.cast(pa.binary())), b""
    )
    utf8_bytes = np.frombuffer(joined[0].as_buffer(), np.uint8)
    # Drop UTF-8 continuation bytes (10xxxxxx), leaving one byte per character.
    lead_bytes = utf8_bytes[utf8_bytes & 0xC0 != 0x80]
    text_offsets = list_offsets(pc.utf8_length(texts).to_numpy())
    is_boundary = np.zeros(len(lead_bytes) + 1, bool)
    is_boundary[1:-1] = UNIT_ENDS[unit](lead_bytes[:-1], lead_bytes[1:])
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return np.diff(boundaries), np.diff(np.searchsorted(boundaries, text_offsets))


def _choose_split_points(
    text: Column, draw_a: Column, draw_b: Column, unit: str
) -> Column:
    """Return `n_units` and the middle part's `start` and `end` code point offsets, chosen by two random draws."""

    def compute_offsets(
        texts: pa.Array, draws_a: pa.Array, draws_b: pa.Array
    ) -> pa.Array:
        draws = np.array([draws_a.fill_null(0), draws_b.fill_null(0)])
        results = []
        for chunk in iter_text_chunks(texts):
            unit_lengths, n_units = split_units(texts[chunk], unit)
            skip_lists, ranks = SkipLists.of(unit_lengths, n_units), np.sort(
                draws[:, chunk] % (n_units + 1), axis=0
            )
            start, end = (
                skip_lists.code_points_before(rank).astype(np.int32) for rank in ranks
            )
            results.append(to_structs(n_units=n_units, start=start, end=end))
        return pa.concat_arrays(results)

    return F.arrow_udf(compute_offsets, "n_units long, start int, end int")(
        text, draw_a, draw_b
    )


def _select_by_form(
    form: Column, assemble: Callable[[tuple[str, ...]], Column], default: Column
) -> Column:
    return F.coalesce(
        *(
            F.when(form == name, assemble(order))
            for name, order in PART_ORDER_BY_FORM.items()
        ),
        default,
    )

"""Upper levels of a recompression grammar, with corpus-wide symbol ids assigned in successive Spark rounds.

In each round, every bundle merges runs and pairs of its symbols, and a shared dictionary assigns ids to the new
symbols and finds the first document containing each. The next round selects its pairs based on these ids. A symbol
that occurs in an earlier document is a verified duplicate, however many words it spans. A symbol unique to one
document cannot be part of a shared higher-level symbol, so it is pruned from the parse, which makes each round
several times smaller than the previous one.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from basketlift.llm import recompression
from basketlift.llm.arrays import parent_indices, find_runs, mix64
from basketlift.llm.dictionaries import RuleDictionary

# Two rounds of run and pair merging increase symbol length by a factor of five to six.
MERGES_PER_ROUND = 2


class Parse(NamedTuple):
    """Segments of a bundle's words encoded as symbols. Word offsets are bundle-wide; `ids` holds the document ids.

    Each symbol has an id in `names` and a column in `places`: its document row, start offset and end offset.
    `suspect` and `verified` hold (start, end) columns for spans whose windows are candidate and confirmed
    duplicates, respectively.
    """

    ids: np.ndarray
    suspect: np.ndarray
    verified: np.ndarray
    places: np.ndarray
    names: np.ndarray

    def only(self, mask: np.ndarray) -> Parse:
        """Return the parse filtered to the symbols selected by `mask`. Dropped symbols leave gaps."""
        return self._replace(places=self.places[:, mask], names=self.names[mask])

    def stretch_sizes(self) -> np.ndarray:
        """Return the number of symbols in each contiguous segment. Segments end at gaps and document boundaries."""
        doc_rows, starts, ends = self.places
        return find_runs(doc_rows, np.cumsum(starts != np.roll(ends, 1)))[1]

    def merged(self, n_rounds: int) -> tuple[Parse, pa.Array]:
        """Merge runs and pairs for `n_rounds`; return the new parse, with hashes as ids, and each new symbol's rule."""
        level = recompression.compress(
            self.names, parent_indices(self.stretch_sizes()), n_rounds
        )
        positions = np.vstack(
            [self.places[:2, level.starts[:-1]], self.places[2, level.starts[1:] - 1]]
        )
        buffers = [
            None,
            pa.py_buffer((level.starts * self.names.itemsize).astype(np.int32)),
            pa.py_buffer(self.names),
        ]
        rules = pa.Array.from_buffers(pa.binary(), len(level.names), buffers)
        return self._replace(places=positions, names=level.names), rules


@dataclass(frozen=True)
class Grammar:
    """Verifies duplicate spans of at least `window` words in `n_rounds` Spark rounds."""

    window: int
    n_rounds: int
    dictionary: RuleDictionary

    def first_rules(self, bundle: int, word_parse: Parse) -> pa.Table:
        """Build a bundle's first-round dictionary requests. Levels too low to span a window keep hashes as ids."""
        n_local_rounds = max(
            round(math.log(self.window / 2, recompression.GROWTH_PER_ROUND)), 0
        )
        return self._next_rules(bundle, word_parse.merged(n_local_rounds)[0])

    def run(self, initial_requests: DataFrame) -> DataFrame:
        """Run all rounds and return the last dictionary responses, from which `parse` reads the accumulated results."""

        def build_next_requests(responses: pa.Table) -> pa.Table:
            parse = self.parse(responses)
            sizes = parse.stretch_sizes()
            return self._next_rules(
                responses["bundle"][0].as_py(), parse.only(np.repeat(sizes > 1, sizes))
            )

        responses = self.dictionary.reply(initial_requests)
        for _ in range(1, self.n_rounds):
            responses = self.dictionary.reply(
                responses.groupBy("bundle").applyInArrow(
                    build_next_requests, RuleDictionary.QUESTIONS
                )
            )
        return responses

    def parse(self, responses: pa.Table) -> Parse:
        """Return a bundle's shared symbols with corpus-wide ids, marking those in an earlier document as verified."""
        state, symbol_ids, first_doc_ids = self.dictionary.read(responses)
        parse = Parse(**state, names=mix64(symbol_ids.view(np.uint64)))
        doc_rows, starts, ends = parse.places
        is_duplicate = (first_doc_ids < parse.ids[doc_rows]) & (
            ends - starts >= self.window
        )
        verified = np.hstack([parse.verified, parse.places[1:, is_duplicate]])
        return parse._replace(verified=verified).only(
            symbol_ids != RuleDictionary.UNSHARED
        )

    def _next_rules(self, bundle: int, parse: Parse) -> pa.Table:
        parse, rules = parse.merged(MERGES_PER_ROUND)
        state = {
            field: values
            for field, values in parse._asdict().items()
            if field != "names"
        }
        return self.dictionary.ask(
            bundle, state, rules, parse.names, parse.ids[parse.places[0]]
        )

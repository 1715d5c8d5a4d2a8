"""Tests that dictionary lookups are consistent across bundles, regardless of how requests are distributed."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from basketlift.llm.dictionaries import RuleDictionary, WindowDictionary


def query_dictionary(spark, dictionary, requests: list[pa.Table]) -> list[tuple]:
    responses = dictionary.reply(
        spark.createDataFrame(pa.concat_tables(requests))
    ).toArrow()
    return [
        dictionary.read(responses.filter(pc.field("bundle") == bundle))
        for bundle in range(len(requests))
    ]


def test_only_equal_rules_share_an_id_despite_hash_collisions(spark):
    dictionary = RuleDictionary(4)
    rules_by_bundle = [
        {7: b"ab", 8: b"ab", 9: b"cd"},
        {3: b"ab", 10: b"cd", 11: b"ef"},
        {},
    ]
    requests = [
        dictionary.ask(
            bundle,
            {"note": np.array([bundle])},
            pa.array(list(rules.values()), pa.binary()),
            np.full(len(rules), 5, np.uint64),
            np.array(list(rules), np.int64),
        )
        for bundle, rules in enumerate(rules_by_bundle)
    ]
    for ordered_requests in (requests, requests[::-1]):
        states, rule_ids, first_occurrences = zip(
            *query_dictionary(spark, dictionary, ordered_requests)
        )
        assert [state["note"].tolist() for state in states] == [[0], [1], [2]]
        assert [ids.tolist() for ids in rule_ids] == [
            [5, 5, 9],
            [5, 9, RuleDictionary.UNSHARED],
            [],
        ]
        assert [occurrences.tolist() for occurrences in first_occurrences] == [
            [3, 3, 9],
            [3, 9, 11],
            [],
        ]


def test_windows_match_only_when_both_hashes_match(spark):
    dictionary = WindowDictionary(3)
    max_uint64 = 2**64 - 1
    windows_by_bundle = [
        [(max_uint64, 1, 5), (max_uint64, 2, 5), (0, 1, 5), (0, 1, 6), (0, 1, 5)],
        [(max_uint64, 1, 4), (0, 2, 4), (0, 1, 5)],
    ]
    requests = []
    for bundle, windows in enumerate(windows_by_bundle):
        high_hashes, low_hashes, ids = np.array(windows, np.uint64).T
        requests.append(
            dictionary.ask(bundle, {}, high_hashes, low_hashes, ids.astype(np.int64))
        )
    actual = [
        seen_earlier.tolist()
        for _, seen_earlier in query_dictionary(spark, dictionary, requests)
    ]
    assert actual == [[True, False, False, True, False], [False, False, False]]

"""Tests that the Jaccard join matches an all-pairs comparison while comparing far fewer pairs."""

from __future__ import annotations

import itertools
import random
import re
import string

import pytest

from orderwake.llm.jaccard import candidates
from orderwake.llm.jaccard.components import find_component_roots
from orderwake.llm.jaccard.join import find_near_duplicate_groups, find_similar_pairs
from orderwake.llm.jaccard.pigeonhole import postings
from orderwake.llm.jaccard.similarity import Similarity
from orderwake.llm.staging import stored
from orderwake.session import create_local_dataframe
from tests.comparing import rows
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_DOCUMENTS, documents, sort_rows, words

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_shingles(text, width):
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
    )
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def all_pairs(shingle_sets, threshold_percent):
    for (i, left), (j, right) in itertools.combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_percent * (
            union := len(left) + len(right) - overlap
        ):
            yield i, j, overlap, union


def find_connected_components(num_nodes, edges):
    components = [{node} for node in range(num_nodes)]
    for src, dst, *_ in edges:
        merged = components[src] | components[dst]
        for node in merged:
            components[node] = merged
    return components


def brute_force_jaccard_dedup(docs, similarity):
    shingle_sets = [make_shingles(text, similarity.width) for _, text in docs]
    groups = find_connected_components(
        len(docs), all_pairs(shingle_sets, similarity.percent)
    )
    ids = [
        [docs[member][0] for member in group if docs[member][0] is not None]
        for group in groups
    ]
    return sort_rows(
        (doc[0], len(shingles), min(member_ids, default=None))
        for doc, shingles, member_ids in zip(docs, shingle_sets, ids)
    )


def apply_random_edits(rng, tokens, num_edits):
    tokens = list(tokens)
    for _ in range(num_edits):
        pos = rng.randrange(len(tokens) + 1)
        tokens[pos : pos + rng.randint(0, 1)] = words(rng, rng.randint(0, 1))
    return tokens


def generate_near_duplicates(seed):
    """Generate chains of edited, truncated and extended texts near the threshold, with sizes spanning band boundaries."""
    rng, texts = random.Random(seed), []
    for length in (3, 9, 20, 33, 38, 70, 125, 140, 270):
        cluster = [words(rng, length)]
        for _ in range(14):
            parent = rng.choice(cluster)
            delta = rng.randint(0, length // 4)
            variants = (
                parent[delta:],
                parent + words(rng, delta),
                apply_random_edits(rng, parent, 1 + delta // 8),
            )
            cluster.append(rng.choice(variants))
        texts += [
            rng.choice([str.upper, str])(rng.choice(" \n\v").join(tokens))
            for tokens in cluster
        ]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_near_duplicate_groups_match_brute_force_including_edge_cases(spark):
    docs = [
        *generate_near_duplicates(1),
        *EDGE_CASE_DOCUMENTS,
        (907, LONG_TEXT + " and more"),
        (908, "É a"),
        (909, "é A"),
        (910, "É\xa0a"),
    ]
    result_df = find_near_duplicate_groups(documents(spark, docs))
    assert rows(
        result_df, "doc_id", "n_shingles", "component_id"
    ) == brute_force_jaccard_dedup(docs, Similarity())
    assert result_df.where("kept != (doc_id <=> component_id)").isEmpty()


@pytest.mark.parametrize("similarity", [Similarity(), Similarity(width=2, percent=40)])
def test_join_finds_all_similar_pairs_with_exact_overlap(spark, similarity):
    docs = generate_near_duplicates(2)
    shingle_sets = [make_shingles(text, similarity.width) for _, text in docs]
    class_ids = [
        shingle_sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    expected = [
        edge
        for edge in all_pairs(shingle_sets, similarity.percent)
        if all(class_ids[node] == node for node in edge[:2])
    ]
    edges_df, members_df = find_similar_pairs(documents(spark, docs), similarity)
    assert rows(edges_df) == expected
    assert rows(members_df) == list(enumerate(class_ids))
    assert any(
        100 * overlap == similarity.percent * union for *_, overlap, union in expected
    )


@pytest.mark.parametrize(("most_edits", "comparisons_per_document"), [(2, 4), (8, 75)])
def test_large_group_avoids_all_pairs_comparison(
    spark, monkeypatch, most_edits, comparisons_per_document
):
    """All-pairs needs 300 comparisons per document. With up to eight edits, half the group are near misses to reject."""
    rng = random.Random(3)
    pair_counts = []
    original_verify = candidates.verified_links
    base_tokens = words(rng, 150)
    docs = [
        (
            doc_id,
            " ".join(apply_random_edits(rng, base_tokens, doc_id % (most_edits + 1))),
        )
        for doc_id in range(600)
    ]

    def count_and_verify(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(candidates, "verified_links", count_and_verify)
    result_df = find_near_duplicate_groups(documents(spark, docs))
    assert rows(
        result_df, "doc_id", "n_shingles", "component_id"
    ) == brute_force_jaccard_dedup(docs, Similarity())
    assert sum(pair_counts) < comparisons_per_document * len(docs)


def test_probes_skip_posting_lists_of_common_passage(spark):
    rng = random.Random(4)
    passage = words(rng, 60)
    texts = [(doc_id, " ".join(passage + words(rng, 70))) for doc_id in range(200)]
    nodes_df = create_local_dataframe(
        spark, texts, {"node": "bigint", "text": "string"}
    )
    assert postings(nodes_df, Similarity(), stored).isEmpty()


def test_finds_connected_components_across_many_small_blocks(spark):
    rng = random.Random(5)
    path = rng.sample(range(40), 40)
    edges = [
        *itertools.pairwise(path),
        *((99, leaf) for leaf in range(50, 99)),
        (41, 42),
        (42, 41),
    ]
    roots_df = find_component_roots(
        create_local_dataframe(spark, edges, {"node": "bigint", "other": "bigint"}),
        stored,
        links_per_block=20,
    )
    assert rows(roots_df) == [
        (node, min(group))
        for node, group in enumerate(find_connected_components(100, edges))
        if min(group) < node
    ]

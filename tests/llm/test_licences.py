"""Tests for the licence index, checked against brute-force template matching."""

import math
import random
import re
from functools import cache

import pytest

from feedstrata.llm.jobs import licence_report
from feedstrata.llm.licence_templates import FAMILY_PHRASES, NOTICES
from feedstrata.llm.licences import WORD, Template, build_rare_word_index, scan_licences
from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.llm.corpora import documents, make_edge_case_rows, prose, write_tables

TEMPLATES = [Template.parse(*template) for template in FAMILY_PHRASES + NOTICES]


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(WORD, (text or "").encode().lower().decode())


def find_exact_matches(text: str) -> list[tuple[int, int]]:
    words = dict(enumerate(tokenize_words(text)))
    matches = []
    for template_id, template in enumerate(TEMPLATES):
        for start in range(-len(template.words), len(words)):
            hits = [
                words.get(start + i) == word for i, word in enumerate(template.words)
            ]
            has_mandatory = all(
                hit
                for hit, required in zip(hits, template.mandatory, strict=True)
                if required
            )
            if has_mandatory and sum(hits) >= 0.8 * len(hits):
                matches.append((template_id, start))
    return matches


def min_prefix_edit_distance(
    pattern: list[tuple[str, bool]], words: list[str]
) -> float:
    """Return the minimum edit distance from (word, is_mandatory) pairs to any prefix of `words`."""

    @cache
    def distance_from(i: int, j: int) -> float:
        if i == len(pattern):
            return 0
        word, is_mandatory = pattern[i]
        costs = [math.inf if is_mandatory else 1 + distance_from(i + 1, j)]
        if j < len(words):
            if words[j] == word or not is_mandatory:
                costs.append((words[j] != word) + distance_from(i + 1, j + 1))
            if not is_mandatory or (i and not pattern[i - 1][1]):
                costs.append(1 + distance_from(i, j + 1))
        return min(costs)

    return distance_from(0, 0)


def find_fuzzy_matches(text: str) -> list[tuple[int, float]]:
    words, matches = tokenize_words(text), []
    for template_id, template in enumerate(TEMPLATES):
        pattern = list(zip(template.words, template.mandatory, strict=True))
        anchor, length = template.mandatory.index(True), len(pattern)
        for pos in (
            pos for pos, word in enumerate(words) if word == template.words[anchor]
        ):
            raw_score = length - min_prefix_edit_distance(pattern[anchor:], words[pos:])
            raw_score -= min_prefix_edit_distance(
                pattern[:anchor][::-1], words[:pos][::-1]
            )
            if raw_score >= max(0.8 * length, sum(template.mandatory)):
                matches.append((template_id, raw_score / max(length, 6)))
    return matches


def test_index_matches_brute_force_on_corrupted_notices(spark):
    rng = random.Random(0)

    # Corrupt a random notice by truncating it and substituting, deleting or inserting words.
    def make_corrupted_notice(*edits: str) -> str:
        words = rng.choice(TEMPLATES).words[rng.choice([0, 0, 1]) :]
        return " ".join(
            rng.choice(edits).format(word) if rng.random() < 0.12 else word
            for word in words
        )

    edit_sets = [("the",), ("the", "", "{0} the", "{0} {0}", "of this {0}")]
    texts = [
        " ".join(make_corrupted_notice(*edits) for _ in range(3))
        for edits in edit_sets
        for _ in range(200)
    ]
    rows = scan_licences(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    for text, row in zip(texts, rows, strict=True):
        assert [
            (match.template, match.score) for match in row.licences
        ] == find_fuzzy_matches(text)
    for text, row in zip(texts[:200], rows, strict=False):
        aligned_matches = {
            (template_id, max(start, 0))
            for template_id, start in find_exact_matches(text)
        }
        assert aligned_matches <= {
            (match.template, match.start) for match in row.licences
        }
    assert any(
        match.score < 1 and match.length > 6 for row in rows for match in row.licences
    )


def test_allows_insertions_and_deletions_only_outside_key_phrases(spark):
    templates = [("x", "one two {{red fox}} three four five {{blue owl}} six")]
    expected_by_text = {
        "so one two red fox three and also four five blue owl six": [(1, 12, 0.8)],
        # On a tie, "and" replaces "one" rather than being inserted after it.
        "one and two red fox three five blue owl six too": [(1, 9, 0.8)],
        "one two red fox three five blue owl six": [(0, 9, 0.9)],
        "one two red fox three and also the four five blue owl six": [],
        "one two red old fox three four five blue owl six": [],
        "one two red fox three four five owl six": [],
    }
    scanned_df = scan_licences(
        documents(spark, enumerate(expected_by_text)), templates
    ).orderBy("doc_id")
    actual = [
        [(m.start, m.length, m.score) for m in row.licences]
        for row in scanned_df.collect()
    ]
    assert actual == list(expected_by_text.values())


def test_templates_are_indexed_by_their_rarest_words():
    template = Template.parse("x", "the {{rare key}} of the odd text")
    idf = {"the": 0, "of": 0.1, "text": 1, "key": 2, "odd": 3, "rare": 4}
    assert build_rare_word_index([template], idf, 1) == {
        "rare": [(0, 1)],
        "odd": [(0, 5)],
    }
    assert set(build_rare_word_index([template], idf, 0.8)) == {"rare", "odd", "key"}
    with pytest.raises(ValueError, match="at least 2 words"):
        Template.parse("x", "{{lonely}}")
    with pytest.raises(ValueError, match="needs a key phrase"):
        Template.parse("x", "nothing is mandatory")


def test_report_counts_matches_and_identifies_licence_versions(spark, tmp_path):
    texts = [
        "CC-BY_cc by, CC BY-NC; MIT\nLicense",
        "Distributed under the Apache License, Version 2.0",
        "Licensed under the Apache License, Version 1.1",
        "mit licenseé, ÉMIT license, cc byte, gnu general license",
        None,
        f"{prose(0, 50_000)} GNU General Public License",
    ]
    data_dir = write_tables(
        tmp_path, documents=documents(spark, enumerate(texts)).toArrow()
    )
    report_df = licence_report(spark, data_dir)
    assert collect_sorted_rows(report_df) == [
        (0, 9, 4, 0, 7, "cc-by,mit", "cc-by,cc-by-nc,mit", 0.5),
        (1, 8, 1, 3, 3, "apache", "apache,apache-2.0", 7 / 8),
        (2, 8, 1, 3, 3, "apache", "apache", 2 / 6),
        (3, 9, 0, None, None, "", "", 0.0),
        (4, 0, 0, None, None, "", "", 0.0),
        (5, 50_004, 1, 50_000, 50_000, "gpl", "gpl", 4 / 6),
    ]
    assert not re.findall("Python|Arrow|Exchange", get_physical_plan(report_df))


def test_preserves_edge_case_rows(odd_documents, no_documents):
    rows = scan_licences(odd_documents).collect()
    assert len(rows) == len(make_edge_case_rows())
    assert all(
        (row.n_words, row.licences) == (len(tokenize_words(row.text)), [])
        for row in rows
    )
    assert scan_licences(no_documents).collect() == []

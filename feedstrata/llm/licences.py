"""Licence detection using a positional inverted index of rare words.

Each template is indexed by its rarest words in the corpus, together with their offsets. Every
occurrence of an indexed word in a document votes for a template starting at ``position - offset``.
When enough postings agree on a start, within the template's edit budget, the candidate is verified
word by word: all key phrases must match exactly, and only a few other words may be substituted,
inserted or deleted. Each template indexes two more words than its edit budget, so the index has no
false negatives on any corpus.

The index is no larger than the templates and is embedded in the query plan. The scan shuffles no
text and uses no Python UDFs.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_min,
    array_position,
    col,
    explode,
    expr,
    flatten,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from feedstrata.llm.expressions import (
    ascii_lower,
    let,
    find_all_matches,
    zip_with_offset,
)
from feedstrata.llm.licence_templates import FAMILY_PHRASES, NOTICES

# Matches runs of digits, a-z and non-ASCII characters. Expects lower-cased text.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Number of postings that must agree on a start position before a candidate is verified.
MIN_AGREEING_POSTINGS = 2

# Shorter matches may only be mentions of a licence, so their scores are scaled down in proportion.
CONCLUSIVE_WORDS = 6

# An alignment cost packs three fields into one long, most significant first: the edit count, the
# indel (insertion or deletion) count, and the diagonal on which the alignment started.
_COST_RADIX = 1 << 20
_EDIT_COST = _COST_RADIX**2
_INDEL_COST = _EDIT_COST + _COST_RADIX


@dataclass(frozen=True)
class Template:
    """A tokenised licence template, with a flag per word marking whether it is mandatory."""

    label: str
    words: tuple[str, ...]
    mandatory: tuple[bool, ...]

    @classmethod
    def parse(cls, label: str, text: str) -> "Template":
        """Parse template text in which ``{{...}}`` encloses the key phrases."""
        parts = re.split(r"\{\{|\}\}", text.encode().lower().decode())
        tokens = [
            (w, i % 2 == 1)
            for i, part in enumerate(parts)
            for w in re.findall(WORD, part)
        ]
        if len(tokens) < MIN_AGREEING_POSTINGS:
            raise ValueError(
                f"The template for {label} needs at least {MIN_AGREEING_POSTINGS} words."
            )
        if not any(is_mandatory for _, is_mandatory in tokens):
            raise ValueError(f"The template for {label} needs a key phrase.")
        return cls(label, *zip(*tokens, strict=True))

    def edits_allowed(self, min_coverage: float) -> int:
        """Return the edit budget: how many words a match may substitute, insert or delete."""
        min_words = math.ceil(min_coverage * len(self.words))
        return len(self.words) - max(
            min_words, sum(self.mandatory), MIN_AGREEING_POSTINGS
        )

    def as_column(self, min_coverage: float) -> Column:
        """Convert to a struct literal. ``anchor`` is the offset of the first mandatory word."""
        return struct(
            lit(self.label).alias("label"),
            split(lit(" ".join(self.words)), " ").alias("words"),
            expr(f"array{self.mandatory}").alias("mandatory"),
            lit(self.mandatory.index(True)).alias("anchor"),
            lit(self.edits_allowed(min_coverage)).alias("edits"),
        )


def scan_licences(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] = FAMILY_PHRASES + NOTICES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Add ``n_words`` and ``licences``, an array of all template matches in the ``text`` column.

    ``templates`` holds (label, template text) pairs. Each match has ``template`` (its index in
    ``templates``), ``label``, ``start`` and ``length`` in words, and a ``score`` of at most 1.
    Words outside key phrases may be substituted, inserted or deleted. Each edit counts as one lost
    word, and at least ``min_coverage`` of the template's words must remain.

    Matches may overlap. Each occurrence of a template's first key phrase yields the match with the
    fewest edits, preferring substitutions on a tie. Matches are ordered by template and position.
    Null or empty texts have no words and no matches, long texts are not truncated, and duplicate
    rows are preserved.
    """
    if not templates or not 0 < min_coverage <= 1:
        raise ValueError(
            "Give at least one template, and a coverage above 0 and up to 1."
        )
    parsed = [Template.parse(*template) for template in templates]
    words = find_all_matches(ascii_lower(col("text")), WORD)
    idf = inverse_document_frequencies(
        documents, words, {w for t in parsed for w in t.words}
    )
    index = build_rare_word_index(parsed, idf, min_coverage)
    template_array = array(*[template.as_column(min_coverage) for template in parsed])

    def scan(tokens: Column) -> Column:
        votes = _filter_supported_votes(_posting_votes(tokens, index), template_array)
        matches = _verify_candidates(
            tokens, _anchor_candidates(tokens, votes, template_array), template_array
        )
        return struct(
            size(tokens).cast("long").alias("n_words"), matches.alias("licences")
        )

    return documents.drop("n_words", "licences").select(
        "*", inline(array(let(words, scan)))
    )


def inverse_document_frequencies(
    documents: DataFrame, words: Column, vocabulary: Iterable[str]
) -> dict[str, float]:
    """Compute the IDF over all documents for each word in a small vocabulary."""
    vocabulary = sorted(vocabulary)
    doc_terms = array_distinct(F.filter(words, lambda word: word.isin(vocabulary)))
    # Append an empty-string sentinel to each document so the same aggregation counts documents.
    occurrences = documents.select(explode(array_append(doc_terms, "")).alias("word"))
    counts = dict(occurrences.groupBy("word").count().collect())
    return {
        w: math.log((1 + counts.get("", 0)) / (1 + counts.get(w, 0)))
        for w in vocabulary
    }


def build_rare_word_index(
    templates: Sequence[Template], idf: Mapping[str, float], min_coverage: float
) -> dict[str, list[tuple[int, int]]]:
    """Map each template's rarest words to postings of (template index, offset in the template)."""
    postings = defaultdict(list)
    for template_id, template in enumerate(templates):
        max_edits = template.edits_allowed(min_coverage)
        rarest_first = sorted(
            enumerate(template.words), key=lambda entry: -idf[entry[1]]
        )
        for offset, word in rarest_first[: max_edits + MIN_AGREEING_POSTINGS]:
            postings[word].append((template_id, offset))
    return dict(postings)


def _posting_votes(words: Column, index: Mapping[str, list[tuple[int, int]]]) -> Column:
    """Return sorted (``template``, ``start``) votes, one per posting of each word."""
    entries = (
        f"'{word}', array({', '.join(f'array({template_id}, {offset})' for template_id, offset in postings)})"
        for word, postings in index.items()
    )
    postings_map = expr(f"map({', '.join(entries)})")

    def get_word_votes(word: Column, pos: Column) -> Column:
        votes = transform(
            postings_map[word],
            lambda entry: struct(
                entry[0].alias("template"), (pos - entry[1]).alias("start")
            ),
        )
        return when(word.isin(list(index)), votes)

    return sort_array(flatten(array_compact(transform(words, get_word_votes))))


def _filter_supported_votes(votes: Column, templates: Column) -> Column:
    """Keep the distinct votes followed by enough others within the template's edit budget."""

    def keep_if_supported(vote: Column, later_vote: Column) -> Column:
        is_near = (
            later_vote["start"] - vote["start"] <= templates[vote["template"]]["edits"]
        )
        return when((vote["template"] == later_vote["template"]) & is_near, vote)

    supported = let(
        votes,
        lambda ordered: zip_with_offset(
            ordered, MIN_AGREEING_POSTINGS - 1, keep_if_supported
        ),
    )
    return let(array_compact(supported), _deduplicate_sorted)


def _anchor_candidates(words: Column, votes: Column, templates: Column) -> Column:
    """Return the distinct candidates near the votes where the template's anchor word matches."""

    def get_candidates(vote: Column) -> Column:
        template = templates[vote["template"]]
        anchor = template["anchor"]
        max_edits = template["edits"]
        starts = F.filter(
            sequence(vote["start"] - max_edits, vote["start"] + max_edits),
            lambda start: get(words, start + anchor) == template["words"][anchor],
        )
        return transform(starts, lambda start: vote.withField("start", start))

    return let(
        sort_array(flatten(transform(votes, get_candidates))), _deduplicate_sorted
    )


def _deduplicate_sorted(ordered: Column) -> Column:
    """Deduplicate a sorted struct array. ``array_distinct`` takes quadratic time on structs."""
    return F.filter(ordered, lambda value, i: ~value.eqNullSafe(get(ordered, i - 1)))


def _verify_candidates(words: Column, candidates: Column, templates: Column) -> Column:
    """Return a match for each candidate that aligns with its template within the edit budget."""

    def verify(candidate: Column) -> Column:
        template = templates[candidate["template"]]
        band_start = candidate["start"] - template["edits"]
        length = size(template["words"])

        def select_best_match(costs: Column) -> Column:
            min_cost = array_min(costs)
            edits = floor(min_cost / _EDIT_COST)
            start = greatest(band_start + min_cost % _COST_RADIX, lit(0))
            end = least(
                band_start + array_position(costs, min_cost) - 1 + length, size(words)
            )
            match = struct(
                candidate["template"].alias("template"),
                template["label"].alias("label"),
                start.cast("int").alias("start"),
                (end - start).cast("int").alias("length"),
                ((length - edits) / greatest(length, lit(CONCLUSIVE_WORDS))).alias(
                    "score"
                ),
            )
            return when(edits <= template["edits"], match)

        return let(_alignment_costs(words, template, band_start), select_best_match)

    return array_compact(transform(candidates, verify))


def _alignment_costs(words: Column, template: Column, band_start: Column) -> Column:
    """Compute the banded edit distance: the minimum final cost per diagonal, null if unreachable.

    On diagonal n, the template word at ``offset`` aligns with the document word at
    ``band_start + n + offset``. An insertion moves up one diagonal and a deletion moves down one.
    The anchor must match on the middle diagonal.
    """

    def compute_next_row(costs: Column, offset: Column) -> Column:
        is_mandatory = template["mandatory"][offset]
        inside_phrase = is_mandatory & get(template["mandatory"], offset - 1)

        def compute_cost(prev_cost: Column, diagonal: Column) -> Column:
            insertion_costs = transform(
                F.slice(costs, 1, diagonal + 1),
                lambda cost, i: cost + (diagonal - i) * _INDEL_COST,
            )
            base_cost = when(inside_phrase, prev_cost).otherwise(
                array_min(insertion_costs)
            )
            is_match = (
                get(words, band_start + diagonal + offset) == template["words"][offset]
            )
            is_match &= (offset != template["anchor"]) | (diagonal == template["edits"])
            edit_cost = least(
                base_cost + _EDIT_COST, get(costs, diagonal + 1) + _INDEL_COST
            )
            return least(when(is_match, base_cost), when(~is_mandatory, edit_cost))

        return transform(costs, compute_cost)

    initial_costs = sequence(lit(0), 2 * template["edits"]).cast("array<long>")
    return aggregate(
        sequence(lit(0), size(template["words"]) - 1), initial_costs, compute_next_row
    )

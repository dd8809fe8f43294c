"""License notice detection in pure Spark SQL, using a positional index of each template's rarest words.

The first pass computes the document frequency of each template word. The second processes every
document independently, so no text is shuffled: each rare (anchor) word gives a candidate start position
for a template, the template's postings are matched against the document at that alignment, and the key
phrases are verified in the surrounding window.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.functions.columns import let, once, fill_null
from wattledger.llm.frames import ascii_lower, typed_literal
from wattledger.llm.license_templates import (
    MENTION_TEMPLATES,
    NOTICE_TEMPLATES,
    LicenseTemplate,
)

# Split words on non-alphanumeric ASCII characters. Java regexes match an explicit list faster than ranges.
_SEPARATORS = "[{}]+".format(
    "".join(rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum())
)

# Partial credit for a word found near, but not at, its expected position.
_SHIFTED_MATCH_WEIGHT = 0.9

_TEMPLATES_SCHEMA = """array<struct<
    label: string, postings: array<struct<word: string, offset: int, weight: double>>,
    weight: double, key_phrases: array<string>>>"""


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = MENTION_TEMPLATES + NOTICE_TEMPLATES,
    min_score: float = 0.6,
    slack: int = 4,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the detected ``notices``, sorted by start position, for each row.

    Each notice has ``start`` (0-based word offset; negative if the text begins mid-notice), ``template``
    (index into ``templates``), ``label``, ``score`` and ``verbatim``. The score is the IDF-weighted fraction
    of template words found at their expected positions. Words shifted up to ``slack`` positions by
    insertions or deletions get 90% credit. A match must score at least ``min_score`` and contain every key
    phrase within the notice or ``slack`` words on either side. Among nearby matches of the same
    template only the best is returned, but verbatim matches are always kept.

    Null and empty texts have no words and no notices. Each text is held in memory as a single array of
    words and scanned in linear time. Duplicate rows and null IDs get no special handling, extra columns
    are ignored, and an empty input produces an empty result.
    """
    if (
        not templates
        or not all(_split_words(template.wording) for template in templates)
        or not 0 < min_score <= 1
    ):
        raise ValueError(
            "a scan needs templates with words, and a least score above 0 and up to 1"
        )
    words = F.array_remove(F.split(ascii_lower(fill_null("text", "")), _SEPARATORS), "")
    tokenized = docs.select("doc_id", once(words).alias("words"))
    idf = _compute_idf(
        tokenized,
        {word for template in templates for word in _split_words(template.wording)},
    )
    encoded_templates = typed_literal(
        [_encode_template(template, idf) for template in templates], _TEMPLATES_SCHEMA
    )
    candidates = _find_candidate_matches(F.col("words"), templates, idf, min_score)
    verified = F.filter(
        candidates,
        lambda candidate: _has_key_phrases(
            F.col("words"),
            candidate["start"],
            encoded_templates[candidate["template"]],
            slack,
        ),
    )
    scored = F.transform(
        verified,
        lambda candidate: _score_candidate(
            F.col("words"), candidate, encoded_templates[candidate["template"]], slack
        ),
    )
    accepted = F.filter(scored, lambda notice: notice["score"] >= min_score)
    notices = let(
        accepted,
        lambda matches: _suppress_nearby_matches(matches, slack, len(templates)),
    )
    return tokenized.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        once(notices).alias("notices"),
    )


def _split_words(text: str) -> list[str]:
    return [
        word for word in re.split(_SEPARATORS, text.encode().lower().decode()) if word
    ]


def _compute_idf(tokenized: DataFrame, vocabulary: set[str]) -> dict[str, float]:
    """Return the smoothed IDF of each vocabulary word.

    An empty-string sentinel is appended to every document, so its count is the total number of documents.
    """
    vocab_words = F.array_distinct(
        F.filter("words", lambda word: word.isin(*vocabulary))
    )
    occurrences = tokenized.select(
        F.explode(F.array_append(vocab_words, "")).alias("word")
    )
    doc_freqs = dict(occurrences.groupBy("word").count().collect())
    return {
        word: 1 + math.log((1 + doc_freqs.get("", 0)) / (1 + doc_freqs.get(word, 0)))
        for word in vocabulary
    }


def _encode_template(template: LicenseTemplate, idf: Mapping[str, float]) -> dict:
    words = _split_words(template.wording)
    return {
        "label": template.label,
        "postings": [
            {"word": word, "offset": offset, "weight": idf[word]}
            for offset, word in enumerate(words)
        ],
        "weight": sum(idf[word] for word in words),
        "key_phrases": [
            f" {' '.join(_split_words(phrase))} "
            for phrase in template.key_phrases or [template.wording]
        ],
    }


def _select_anchor_words(
    template: LicenseTemplate, idf: Mapping[str, float], min_score: float
) -> Iterator[tuple[int, str]]:
    """Yield ``(offset, word)`` for a template's rarest words until the rest cannot reach ``min_score`` alone."""
    words = _split_words(template.wording)
    total_weight = remaining_weight = sum(idf[word] for word in words)
    for offset, word in sorted(enumerate(words), key=lambda posting: -idf[posting[1]]):
        if remaining_weight < min_score * total_weight - 1e-9:
            return
        remaining_weight -= idf[word]
        yield offset, word


def _find_candidate_matches(
    words: Column,
    templates: Sequence[LicenseTemplate],
    idf: Mapping[str, float],
    min_score: float,
) -> Column:
    """Return the distinct (start, template) pairs where an anchor word appears at its expected offset.

    Each pair is encoded as a single integer, because Spark deduplicates integers by hashing but
    structs by pairwise comparison.
    """
    num_templates = len(templates)
    anchor_index = defaultdict(list)
    for template_id, template in enumerate(templates):
        for offset, word in _select_anchor_words(template, idf, min_score):
            anchor_index[word].append(template_id - offset * num_templates)
    postings = typed_literal(anchor_index, "map<string, array<bigint>>")

    def decode_candidate(code: Column) -> Column:
        template_id = F.pmod(code, num_templates)
        return F.struct(
            ((code - template_id) / num_templates).cast("int").alias("start"),
            template_id.cast("int").alias("template"),
        )

    hits = F.array_compact(
        F.transform(
            words, lambda word, position: F.when(word.isin(*anchor_index), position)
        )
    )
    codes = F.transform(
        hits,
        lambda hit: F.transform(
            postings[words[hit]],
            lambda posting: posting + hit.cast("long") * num_templates,
        ),
    )
    return F.transform(
        F.sort_array(F.array_distinct(F.flatten(codes))), decode_candidate
    )


def _score_candidate(
    words: Column, candidate: Column, template: Column, slack: int
) -> Column:
    def score_posting(posting: Column) -> Column:
        def matches_at(shift: Column | int) -> Column:
            return (
                F.get(words, candidate["start"] + posting["offset"] + shift)
                == posting["word"]
            )

        shifts = F.sequence(F.lit(-slack), F.lit(slack))
        return (
            F.when(matches_at(0), 1.0)
            .when(F.exists(shifts, matches_at), _SHIFTED_MATCH_WEIGHT)
            .otherwise(0.0)
        )

    def build_notice(word_scores: Column) -> Column:
        is_verbatim = F.array_min(word_scores) == 1
        weighted_scores = F.zip_with(
            word_scores,
            template["postings"]["weight"],
            lambda score, weight: score * weight,
        )
        matched_weight = F.aggregate(
            weighted_scores, F.lit(0.0), lambda acc, x: acc + x
        )
        return F.struct(
            candidate["start"].alias("start"),
            candidate["template"].alias("template"),
            template["label"].alias("label"),
            F.when(is_verbatim, 1.0)
            .otherwise(matched_weight / template["weight"])
            .alias("score"),
            is_verbatim.alias("verbatim"),
        )

    return let(F.transform(template["postings"], score_posting), build_notice)


def _suppress_nearby_matches(notices: Column, slack: int, num_templates: int) -> Column:
    """Drop non-verbatim notices that start within ``slack`` words of a better match of the same template.

    Notices are sorted by start position, so only a small window of neighbors needs to be checked.
    """
    radius = (slack + 1) * num_templates

    def should_keep(notice: Column, index: Column) -> Column:
        def is_better_neighbor(other: Column) -> Column:
            is_near = (other["template"] == notice["template"]) & (
                F.abs(other["start"] - notice["start"]) <= slack
            )
            is_earlier_tie = (other["score"] == notice["score"]) & (
                other["start"] < notice["start"]
            )
            return is_near & ((other["score"] > notice["score"]) | is_earlier_tie)

        neighbors = F.slice(
            notices, F.greatest(index - radius, F.lit(0)) + 1, 2 * radius + 1
        )
        return notice["verbatim"] | ~F.exists(neighbors, is_better_neighbor)

    return F.filter(notices, should_keep)


def _has_key_phrases(
    words: Column, start: Column, template: Column, slack: int
) -> Column:
    window_start = F.greatest(start - slack, F.lit(0))
    window_words = F.slice(
        words,
        window_start + 1,
        start + F.size(template["postings"]) + slack - window_start,
    )
    passage = F.concat(F.lit(" "), F.array_join(window_words, " "), F.lit(" "))
    return F.forall(template["key_phrases"], lambda phrase: passage.contains(phrase))
